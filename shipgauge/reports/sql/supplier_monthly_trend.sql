-- uses: period_items
SELECT *, order_items = max(order_items) OVER supplier AS is_peak_volume,
       (supplier_otd = min(supplier_otd) OVER supplier) IS TRUE AS is_lowest_otd
FROM (
    SELECT seller_id, year_month, count(*) AS order_items,
           count(*) FILTER (handover_on_time = 0) AS late_handovers,
           sum(handover_on_time) / count(handover_on_time) AS supplier_otd,
           sum(seller_processing_days) / count(seller_processing_days) AS avg_processing_days
    FROM period_items GROUP BY seller_id, year_month
)
WINDOW supplier AS (PARTITION BY seller_id)
