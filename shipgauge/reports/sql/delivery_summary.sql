-- uses: period_orders
SELECT ['state_month', 'state', 'month', 'all'][1 + grouping(state, year_month)] AS grain,
       state, year_month, count(*) AS orders,
       count(*) FILTER (delivery_on_time = 0) AS late_orders,
       avg(delivery_on_time) AS customer_otd, avg(lead_time_days) AS avg_lead_time_days,
       avg(days_late) FILTER (delivery_on_time = 0) AS avg_days_late
FROM period_orders GROUP BY CUBE (state, year_month)
