-- uses: fact_orders
SELECT order_id, max(days_late) AS days_late, review_score_min
FROM fact_orders WHERE delivery_on_time = 0 AND is_complaint = 1 GROUP BY order_id, review_score_min
