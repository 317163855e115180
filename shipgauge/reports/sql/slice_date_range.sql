-- uses: fact_orders, fact_order_items
WITH ranges(start_date, end_date) AS (VALUES
    (DATE '2017-10-10', DATE '2018-01-20'),
    (DATE '2017-11-24', DATE '2017-11-30'),
    (DATE '2018-08-15', DATE '2018-10-10')
)
SELECT *, (coalesce(revenue_brl, 0) - revenue_py_brl) / nullif(revenue_py_brl, 0) AS revenue_yoy
FROM ranges, LATERAL (
    SELECT count(*) AS orders FROM fact_orders WHERE purchase_date BETWEEN start_date AND end_date
), LATERAL (
    SELECT sum(price_brl)::decimal(22,2) AS revenue_brl FROM fact_order_items
    WHERE purchase_date BETWEEN start_date AND end_date
), LATERAL (
    SELECT sum(price_brl)::decimal(22,2) AS revenue_py_brl FROM fact_order_items
    WHERE purchase_date BETWEEN start_date - INTERVAL 1 YEAR AND end_date - INTERVAL 1 YEAR
)
