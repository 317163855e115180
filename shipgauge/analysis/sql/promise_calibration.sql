-- uses: period_orders
SELECT state, len(delays) AS known_orders,
       delays[(known_orders + 1) // 2] AS median_days_late,
       delays[(92 * known_orders + 99) // 100] AS days_to_add
FROM (
    SELECT state, list_sort(list(days_late)) AS delays
    FROM period_orders WHERE days_late IS NOT NULL GROUP BY state
)
