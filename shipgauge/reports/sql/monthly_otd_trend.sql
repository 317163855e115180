-- uses: period_months, period_orders, period_items
SELECT *, customer_otd >= 0.92 AS customer_meets_target,
       supplier_otd >= 0.92 AS supplier_meets_target,
       (customer_otd = min(customer_otd) OVER ()) IS TRUE AS is_worst
FROM (
    SELECT year_month,
           (SELECT sum(delivery_on_time) / count(delivery_on_time) FROM period_orders o
            WHERE o.year_month = m.year_month) AS customer_otd,
           (SELECT sum(handover_on_time) / count(handover_on_time) FROM period_items i
            WHERE i.year_month = m.year_month) AS supplier_otd
    FROM period_months m
)
