-- uses: period_orders
SELECT zip_prefix, count(*) AS late_orders, (sum(count(*)) OVER ())::bigint AS total_late
FROM period_orders WHERE delivery_on_time = 0 AND zip_prefix IS NOT NULL
GROUP BY zip_prefix QUALIFY 500 * late_orders >= total_late
