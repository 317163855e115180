-- uses: period_months, period_orders
SELECT *, (avg_lead_time_days = max(avg_lead_time_days) OVER ()) IS TRUE AS is_slowest
FROM (
    SELECT year_month, sum(lead_time_days) / count(lead_time_days) AS avg_lead_time_days,
           avg(days_late) FILTER (delivery_on_time = 0) AS avg_days_late
    FROM period_months LEFT JOIN period_orders USING (year_month) GROUP BY year_month
)
