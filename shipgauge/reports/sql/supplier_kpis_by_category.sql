-- uses: period_items, core_products
SELECT category, count(*) AS order_items, count(DISTINCT [seller_id]) AS active_suppliers,
       sum(price_brl)::decimal(22,2) AS revenue_brl, avg(handover_on_time) AS supplier_otd,
       count(*) FILTER (handover_on_time = 0) AS late_handovers,
       avg(seller_processing_days) AS avg_processing_days,
       avg(is_complaint) AS supplier_complaint_rate
FROM period_items LEFT JOIN core_products USING (product_id) GROUP BY category
