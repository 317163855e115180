-- uses: period_orders
SELECT state, year_month, len(days) AS orders,
       days[(50 * orders + 99) // 100] AS p50_days,
       days[(90 * orders + 99) // 100] AS p90_days,
       days[(99 * orders + 99) // 100] AS p99_days
FROM (
    SELECT state, year_month, list_sort(list(lead_time_days)) AS days
    FROM period_orders WHERE lead_time_days IS NOT NULL GROUP BY state, year_month
)
