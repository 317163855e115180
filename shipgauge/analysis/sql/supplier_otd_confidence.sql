-- uses: period_items
WITH suppliers AS (
    SELECT seller_id, count(*) / avg(order_size) AS n, sum(handover_on_time) / count(*) AS p,
           1.959963984540054::double AS z
    FROM (
        SELECT *, count(*) OVER (PARTITION BY seller_id, order_id) AS order_size
        FROM period_items WHERE handover_on_time IS NOT NULL
    )
    GROUP BY seller_id
), intervals AS (
    SELECT *, list_transform([-1, 1], lambda side:
        (p + z * z / (2 * n) + side * z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
        / (1 + z * z / n)) AS ends
    FROM suppliers
)
SELECT seller_id, n AS effective_orders, p AS supplier_otd,
       greatest(ends[1], 0) AS otd_low, least(ends[2], 1) AS otd_high,
       3 - (p >= 0.90)::int - (p >= 0.95)::int AS otd_status,
       otd_high < 0.90 OR otd_low >= 0.95 OR (otd_low >= 0.90 AND otd_high < 0.95) AS is_settled
FROM intervals
