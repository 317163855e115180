-- Each row names a measure, how it is taken and the default target for it.
-- uses: period_orders, period_items, dq_by_dimension
SELECT kpi, kpi_value, direction, goal::double AS target,
       if(direction = '>=', kpi_value >= target, kpi_value <= target) AS met
FROM (VALUES
    ('customer_otd', (SELECT avg(delivery_on_time) FROM period_orders), '>=', 0.92),
    ('complaint_rate', (SELECT avg(is_complaint) FROM period_orders), '<=', 0.10),
    ('cancellation_rate', (SELECT avg(is_canceled) FROM period_orders), '<=', 0.01),
    ('supplier_otd', (SELECT avg(handover_on_time) FROM period_items), '>=', 0.95),
    ('avg_processing_days', (SELECT avg(seller_processing_days) FROM period_items), '<=', 3),
    ('supplier_complaint_rate', (SELECT avg(is_complaint) FROM period_items), '<=', 0.12),
    ('dq_score', (SELECT dq_score FROM dq_by_dimension WHERE dimension = 'all'), '>=', 0.99)
) AS kpis(kpi, kpi_value, direction, goal)
