-- uses: period_months, fact_orders, fact_order_items
WITH choices AS (
    SELECT year(first_day)::int AS year, coalesce('Q' || quarter(first_day), 'all') AS quarter,
           min(first_day) AS starts, last_day(max(first_day)) AS ends
    FROM period_months GROUP BY year(first_day), ROLLUP (quarter(first_day))
)
SELECT year, quarter, orders, revenue_brl, customer_otd, supplier_otd, complaint_rate,
       revenue_py_brl,
       (coalesce(revenue_brl, 0) - revenue_py_brl) / nullif(revenue_py_brl, 0) AS revenue_yoy
FROM choices, LATERAL (
    SELECT count(*) AS orders, avg(delivery_on_time) AS customer_otd,
           avg(is_complaint) AS complaint_rate
    FROM fact_orders WHERE purchase_date BETWEEN starts AND ends
), LATERAL (
    SELECT sum(price_brl)::decimal(22,2) AS revenue_brl, avg(handover_on_time) AS supplier_otd
    FROM fact_order_items WHERE purchase_date BETWEEN starts AND ends
), LATERAL (
    SELECT sum(price_brl)::decimal(22,2) AS revenue_py_brl FROM fact_order_items
    WHERE purchase_date BETWEEN starts - INTERVAL 1 YEAR AND ends - INTERVAL 1 YEAR
)
