-- uses: period_orders
WITH states AS (
    SELECT state,
           count(*) FILTER (year(purchase_date) = 2017) AS orders_before,
           count(*) FILTER (year(purchase_date) = 2018) AS orders_after,
           avg(delivery_on_time) FILTER (year(purchase_date) = 2017) AS otd_before,
           avg(delivery_on_time) FILTER (year(purchase_date) = 2018) AS otd_after
    FROM period_orders WHERE delivery_on_time IS NOT NULL AND month(purchase_date) <= 8
    GROUP BY state
), weighted AS (
    SELECT *, orders_before / nullif(sum(orders_before) OVER (), 0) AS w0,
           orders_after / nullif(sum(orders_after) OVER (), 0) AS w1
    FROM states
)
SELECT * EXCLUDE (w0, w1), coalesce(otd_after - otd_before, 0) * (w0 + w1) / 2 AS rate_effect,
       (w1 - w0) * list_avg([otd_before, otd_after]) AS mix_effect
FROM weighted
