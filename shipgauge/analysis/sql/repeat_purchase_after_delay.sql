-- uses: period_orders
WITH dated AS (
    SELECT *, min(purchase_date) OVER (PARTITION BY customer_unique_id) AS first_day
    FROM period_orders WHERE customer_unique_id IS NOT NULL
), starts AS (
    SELECT min(delivery_on_time) FILTER (purchase_date = first_day) AS first_on_time,
           bool_or(purchase_date - first_day BETWEEN 1 AND 180) AS came_back
    FROM dated WHERE first_day + 180 <= '2018-08-31' GROUP BY customer_unique_id
)
SELECT first_on_time, count(*) AS buyers, count(*) FILTER (came_back) AS returning_buyers,
       returning_buyers / buyers AS return_rate
FROM starts GROUP BY first_on_time
