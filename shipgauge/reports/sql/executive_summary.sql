-- uses: period_orders, period_items, fact_order_items
SELECT *, (coalesce(revenue_brl, 0) - revenue_py_brl) / nullif(revenue_py_brl, 0) AS revenue_yoy
FROM (
    SELECT (SELECT sum(price_brl) FROM period_items)::decimal(22,2) AS revenue_brl,
           count(*) AS orders, avg(delivery_on_time) AS customer_otd,
           (SELECT avg(handover_on_time) FROM period_items) AS supplier_otd,
           avg(is_complaint) AS complaint_rate,
           (SELECT sum(price_brl)::decimal(22,2) FROM fact_order_items
            WHERE purchase_date BETWEEN '2016-01-01' AND '2017-08-31') AS revenue_py_brl
    FROM period_orders
)
