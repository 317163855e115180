-- The measures of each supplier in the analysis period.
-- uses: period_items
SELECT seller_id, count(*) AS order_items,
       sum(price_brl)::decimal(22,2) AS revenue_brl,
       sum(handover_on_time) / count(handover_on_time) AS supplier_otd,
       count(*) FILTER (handover_on_time = 0) AS late_handovers,
       avg(seller_processing_days) AS avg_processing_days,
       sum(is_complaint) / count(is_complaint) AS supplier_complaint_rate,
       3 - (supplier_otd >= 0.90)::int - (supplier_otd >= 0.95)::int AS otd_status,
       (order_items >= 20)::int AS is_relevant
FROM period_items GROUP BY seller_id
