-- uses: fact_orders, fact_order_items
SELECT d::date AS calendar_date, year(d)::int AS year, 'Q' || quarter(d) AS quarter,
       month(d)::int AS month_no, strftime(d, '%b %Y') AS month_label,
       strftime(d, '%Y-%m') AS year_month, week(d)::int AS iso_week,
       d BETWEEN '2017-01-01' AND '2018-08-31' AS is_analysis_period,
       (SELECT count(*) FROM fact_orders WHERE purchase_date = d) AS orders,
       (SELECT sum(price_brl)::decimal(22,2) FROM fact_order_items WHERE purchase_date = d)
           AS revenue_brl
FROM generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY) AS days(d)
