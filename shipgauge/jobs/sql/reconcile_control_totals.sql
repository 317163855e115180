-- Each row names a control total, its signed-off value and how it is measured.
-- uses: fact_orders, fact_order_items, dq_report, validate_measures_all
WITH totals(test_name, expected, actual) AS (VALUES
    ('stg.orders rows', 99441, (SELECT count(*) FROM raw_orders)),
    ('stg.order_items rows', 112650, (SELECT count(*) FROM raw_order_items)),
    ('stg.customers rows', 99441, (SELECT count(*) FROM raw_customers)),
    ('stg.sellers rows', 3095, (SELECT count(*) FROM raw_sellers)),
    ('stg.products rows', 32951, (SELECT count(*) FROM raw_products)),
    ('stg.order_reviews rows', 99224, (SELECT count(*) FROM raw_order_reviews)),
    ('mart.fact_orders rows', 99441, (SELECT count(*) FROM fact_orders)),
    ('mart.fact_order_items rows', 112650, (SELECT count(*) FROM fact_order_items)),
    ('revenue BRL (all)', 13591643.70, (SELECT revenue_brl FROM validate_measures_all)),
    ('canceled orders', 1234, (SELECT count(*) FROM fact_orders WHERE is_canceled = 1)),
    ('late orders', 6535, (SELECT late_orders FROM validate_measures_all)),
    ('late handovers', 10423, (SELECT late_handovers FROM validate_measures_all)),
    ('customer OTD % (all)', 93.23, (SELECT 100 * customer_otd FROM validate_measures_all)),
    ('supplier OTD % (all)', 90.65, (SELECT 100 * supplier_otd FROM validate_measures_all)),
    ('DQ failed rows (sum)', 4542, (SELECT sum(failed_rows) FROM dq_report))
)
SELECT test_name, expected::decimal(18,2) AS expected_value, actual::decimal(18,2) AS actual_value,
       if(expected_value = actual_value, 'PASS', 'FAIL') AS result
FROM totals ORDER BY result, test_name
