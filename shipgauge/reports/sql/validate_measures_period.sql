-- uses: executive_summary, period_comparison
WITH revenues AS (
    SELECT coalesce(max(revenue_brl) FILTER (period = '2018 Jan-Aug'), 0) AS this,
           max(revenue_brl) FILTER (period = '2017 Jan-Aug') AS earlier
    FROM period_comparison
), unrounded AS (
    SELECT orders, revenue_brl, customer_otd, supplier_otd, complaint_rate,
           (SELECT (this - earlier) / nullif(earlier, 0) FROM revenues) AS revenue_yoy
    FROM executive_summary
)
SELECT orders, revenue_brl,
       round(COLUMNS(* EXCLUDE (orders, revenue_brl))::decimal(30,13), 4)::double
FROM unrounded
