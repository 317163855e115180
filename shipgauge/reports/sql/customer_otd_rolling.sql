-- uses: period_months, period_orders, located_orders
WITH series AS (
    SELECT 'all' AS grain, NULL::varchar AS state UNION SELECT 'state', state FROM period_orders
), points AS (
    SELECT *, unnest((SELECT list(first_day) FROM period_months)) AS first_day FROM series
)
SELECT grain, p.state, strftime(first_day, '%Y-%m') AS year_month,
       count(delivery_on_time) AS known_orders,
       count(*) FILTER (delivery_on_time = 1) AS on_time_orders,
       on_time_orders / nullif(known_orders, 0) AS rolling_otd
FROM points p LEFT JOIN located_orders o
  ON purchase_date BETWEEN first_day - INTERVAL 2 MONTH AND last_day(first_day)
 AND (grain = 'all' OR p.state IS NOT DISTINCT FROM o.state)
GROUP BY grain, p.state, first_day
