-- uses: period_items
WITH items AS (
    SELECT *, handover_on_time = 0 AS left_late, left_late AND delivery_on_time = 0 AS came_late,
           came_late AND is_complaint = 1 AS criticised
    FROM period_items
)
SELECT seller_id, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (left_late) AS late_handover_orders,
       count(DISTINCT order_id) FILTER (came_late) AS late_delivery_orders,
       count(DISTINCT order_id) FILTER (criticised) AS complaint_orders,
       coalesce(sum(price_brl) FILTER (criticised), 0)::decimal(22,2) AS complaint_revenue_brl
FROM items GROUP BY seller_id HAVING bool_or(left_late)
