-- uses: period_orders
SELECT count(*) FILTER (delivery_on_time = 0) AS reviewed_late,
       count(*) FILTER (delivery_on_time = 1) AS reviewed_on_time,
       avg(is_complaint) FILTER (delivery_on_time = 0) AS complaint_rate_late,
       avg(is_complaint) FILTER (delivery_on_time = 1) AS complaint_rate_on_time,
       complaint_rate_late / nullif(complaint_rate_on_time, 0) AS lift
FROM period_orders WHERE is_complaint IS NOT NULL
