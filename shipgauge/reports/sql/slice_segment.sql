-- uses: period_months, period_orders, period_items, supplier_segments
WITH chosen AS (
    SELECT * FROM period_items JOIN supplier_segments USING (seller_id)
    WHERE abc_segment = 'A' AND otd_segment = 'Red'
)
SELECT m.year_month,
       (SELECT count(*) FROM period_orders o WHERE o.year_month = m.year_month) AS orders,
       count(seller_id) AS order_items, count(DISTINCT seller_id) AS active_suppliers,
       count(*) FILTER (handover_on_time = 0) AS late_handovers,
       sum(price_brl)::decimal(22,2) AS revenue_brl, avg(handover_on_time) AS supplier_otd,
       avg(is_complaint) AS supplier_complaint_rate
FROM period_months m LEFT JOIN chosen USING (year_month) GROUP BY m.year_month
