-- uses: fact_orders, fact_order_items
WITH periods(period, first_day, last_day) AS (VALUES
    ('2017', DATE '2017-01-01', DATE '2017-12-31'),
    ('2018 Jan-Aug', DATE '2018-01-01', DATE '2018-08-31'),
    ('2017 Jan-Aug', DATE '2017-01-01', DATE '2017-08-31')
)
SELECT period, orders, revenue_brl, customer_otd, supplier_otd
FROM periods, LATERAL (
    SELECT count(*) AS orders, avg(delivery_on_time) AS customer_otd
    FROM fact_orders WHERE purchase_date BETWEEN first_day AND last_day
), LATERAL (
    SELECT sum(price_brl)::decimal(22,2) AS revenue_brl, avg(handover_on_time) AS supplier_otd
    FROM fact_order_items WHERE purchase_date BETWEEN first_day AND last_day
)
