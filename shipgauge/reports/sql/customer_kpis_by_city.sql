-- uses: period_orders
SELECT state, city, count(*) AS orders, count(*) FILTER (delivery_on_time = 0) AS late_orders,
       avg(is_canceled) AS cancellation_rate, avg(delivery_on_time) AS customer_otd,
       avg(lead_time_days) AS avg_lead_time_days,
       avg(days_late) FILTER (delivery_on_time = 0) AS avg_days_late,
       avg(is_complaint) AS complaint_rate,
       avg(is_complaint) FILTER (delivery_on_time = 0) AS complaint_rate_late,
       avg(is_complaint) FILTER (delivery_on_time = 1) AS complaint_rate_on_time
FROM period_orders GROUP BY state, city
