-- uses: period_months, period_orders, handovers
SELECT *, (coalesce(revenue_brl, 0) - revenue_py_brl) / nullif(revenue_py_brl, 0) AS revenue_yoy
FROM (
    SELECT year_month,
           (SELECT count(*) FROM period_orders o WHERE o.year_month = m.year_month) AS orders,
           (SELECT sum(price_brl)::decimal(22,2) FROM handovers i
            WHERE i.year_month = m.year_month) AS revenue_brl,
           (SELECT sum(price_brl)::decimal(22,2) FROM handovers i
            WHERE i.year_month = strftime(first_day - INTERVAL 1 YEAR, '%Y-%m')) AS revenue_py_brl
    FROM period_months m
)
