-- uses: period_orders, period_items, located_items
WITH visible AS (SELECT * FROM period_items WHERE customer_state = 'SP')
SELECT *, (coalesce(revenue_brl, 0) - revenue_py_brl) / nullif(revenue_py_brl, 0) AS revenue_yoy
FROM (
    SELECT (SELECT sum(price_brl) FROM visible)::decimal(22,2) AS revenue_brl,
           count(*) AS orders, avg(delivery_on_time) AS customer_otd,
           (SELECT avg(handover_on_time) FROM visible) AS supplier_otd,
           avg(is_complaint) AS complaint_rate,
           (SELECT sum(price_brl)::decimal(22,2) FROM located_items
            WHERE purchase_date BETWEEN '2016-01-01' AND '2017-08-31'
              AND customer_state = 'SP') AS revenue_py_brl
    FROM period_orders WHERE state = 'SP'
)
