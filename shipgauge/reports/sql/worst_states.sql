-- uses: period_orders
WITH states AS (
    SELECT state, count(*) AS orders,
           sum(delivery_on_time) / count(delivery_on_time) AS customer_otd
    FROM period_orders GROUP BY state
)
SELECT *, CASE WHEN orders >= 500 AND customer_otd IS NOT NULL THEN (
              SELECT 1 + count(*) FROM states worse
              WHERE worse.orders >= 500 AND worse.customer_otd < states.customer_otd
          ) END AS worst_rank
FROM states
