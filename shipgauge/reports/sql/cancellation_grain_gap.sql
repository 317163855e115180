-- uses: located_orders, handovers
SELECT *, (SELECT avg(is_canceled) FROM handovers i
           WHERE i.year_month IS NOT DISTINCT FROM m.year_month) AS item_grain_rate
FROM (
    SELECT year_month, count(*) AS orders, sum(is_canceled)::bigint AS canceled_orders,
           count(*) FILTER (item_count = 0) AS orders_without_items,
           avg(is_canceled) AS order_grain_rate
    FROM located_orders GROUP BY year_month
) m
