-- uses: latest_versions
SELECT year_month, count(*) AS orders, sum(is_canceled)::bigint AS canceled_orders,
       count(*) FILTER (delivery_on_time = 0) AS late_orders,
       avg(delivery_on_time) AS customer_otd, avg(lead_time_days) AS avg_lead_time_days
FROM latest_versions GROUP BY year_month
