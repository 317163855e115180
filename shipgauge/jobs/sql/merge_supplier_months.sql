-- uses: judged_orders, merged_orders, core_order_items
WITH both_states AS (
    SELECT false AS is_merged, * FROM judged_orders WHERE update_id IS NULL
    UNION ALL
    SELECT true, * FROM merged_orders
), counts AS (
    SELECT is_merged, seller_id, year_month, count(*) AS order_items,
           count(delivered_carrier_ts <= shipping_limit_ts) AS known_handovers,
           count(*) FILTER (delivered_carrier_ts > shipping_limit_ts) AS late_handovers,
           sum(price_brl)::decimal(22,2) AS revenue_brl
    FROM core_order_items JOIN both_states USING (order_id) GROUP BY ALL
)
SELECT * EXCLUDE (is_merged), count(*) = 1 AS is_restated
FROM counts GROUP BY ALL HAVING bool_or(is_merged)
