-- uses: order_verdicts, fact_order_items
WITH of_orders AS (
    SELECT purchase_ts::date AS day, count(*) // 8 AS n, count(*) FILTER (fails) AS failed
    FROM order_verdicts WHERE update_id IS NULL GROUP BY day
), of_items AS (
    SELECT purchase_date AS day, count(*) AS n, sum(price_brl) AS revenue,
           2 * count(*) - count(*) FILTER (price_brl > 0)
               - count(*) FILTER (seller_id IN (SELECT seller_id FROM raw_sellers)) AS failed
    FROM fact_order_items GROUP BY day
)
SELECT o.day AS purchase_date, o.n AS orders, coalesce(i.n, 0) AS order_items,
       i.revenue::decimal(22,2) AS revenue_brl, 8 * orders + 2 * order_items AS checked_rows,
       o.failed + coalesce(i.failed, 0) AS failed_rows, 1 - failed_rows / checked_rows AS dq_score,
       if(100 * failed_rows <= checked_rows, 'released', 'held') AS status
FROM of_orders o LEFT JOIN of_items i ON o.day IS NOT DISTINCT FROM i.day
