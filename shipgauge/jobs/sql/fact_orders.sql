-- uses: judged_orders, core_order_reviews, order_item_rollup
SELECT order_id, customer_id, order_status, purchase_date, estimated_delivery_date, delivered_date,
       is_delivered, is_canceled, delivery_on_time, lead_time_days, days_late, review_score_min,
       (review_score_min <= 2)::int AS is_complaint,
       coalesce(COLUMNS(['item_count', 'order_value_brl', 'freight_brl']), 0)
FROM judged_orders
LEFT JOIN core_order_reviews USING (order_id)
LEFT JOIN order_item_rollup USING (order_id)
WHERE update_id IS NULL
