-- Each fraction is rounded in whole numbers, so that exact halves go up.
-- uses: fact_orders, fact_order_items, dq_report
WITH fractions(name, part, whole, scale) AS (
    SELECT 'cancellation_rate', sum(is_canceled), count(*), 10000 FROM fact_orders
    UNION ALL
    SELECT 'customer_otd', sum(delivery_on_time), count(delivery_on_time), 10000 FROM fact_orders
    UNION ALL
    SELECT 'supplier_otd', sum(handover_on_time), count(handover_on_time), 10000
    FROM fact_order_items
    UNION ALL
    SELECT 'complaint_rate', sum(is_complaint), count(is_complaint), 10000 FROM fact_orders
    UNION ALL
    SELECT 'complaint_rate_late', sum(is_complaint), count(is_complaint), 10000
    FROM fact_orders WHERE delivery_on_time = 0
    UNION ALL
    SELECT 'complaint_rate_on_time', sum(is_complaint), count(is_complaint), 10000
    FROM fact_orders WHERE delivery_on_time = 1
    UNION ALL
    SELECT 'avg_lead_time_days', sum(lead_time_days), count(lead_time_days), 100 FROM fact_orders
    UNION ALL
    SELECT 'avg_days_late', sum(days_late), count(*), 100 FROM fact_orders WHERE days_late > 0
    UNION ALL
    SELECT 'avg_processing_days', sum(seller_processing_days), count(seller_processing_days), 100
    FROM fact_order_items
    UNION ALL
    SELECT 'dq_score', coalesce(sum(total_rows - failed_rows), 1),
           coalesce(sum(total_rows), 1), 10000
    FROM dq_report WHERE total_rows > 0
), rounded AS (
    SELECT name, (2 * part * scale + whole) // nullif(2 * whole, 0) / scale AS figure FROM fractions
)
SELECT (SELECT count(*) FROM fact_orders) AS orders,
       (SELECT count(*) FROM fact_order_items) AS order_items,
       (SELECT sum(price_brl)::decimal(22,2) FROM fact_order_items) AS revenue_brl,
       (SELECT count(*) FROM fact_orders WHERE delivery_on_time = 0) AS late_orders,
       (SELECT count(*) FROM fact_order_items WHERE handover_on_time = 0) AS late_handovers, *
FROM rounded PIVOT (max(figure) FOR name IN (
    'cancellation_rate', 'customer_otd', 'supplier_otd', 'complaint_rate', 'complaint_rate_late',
    'complaint_rate_on_time', 'avg_lead_time_days', 'avg_days_late', 'avg_processing_days',
    'dq_score'))
