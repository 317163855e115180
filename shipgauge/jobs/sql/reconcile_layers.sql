-- uses: core_order_items, fact_orders, fact_order_items
WITH sides(test_name, one, other) AS (VALUES
    ('orders kept', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM fact_orders)),
    ('items kept', (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM fact_order_items)),
    ('revenue kept',
     (SELECT sum(price_brl) FROM core_order_items), (SELECT sum(price_brl) FROM fact_order_items)),
    ('facts agree on items',
     (SELECT sum(item_count)::bigint FROM fact_orders), (SELECT count(*) FROM fact_order_items)),
    ('facts agree on revenue',
     (SELECT sum(order_value_brl) FROM fact_orders), (SELECT sum(price_brl) FROM fact_order_items)),
    ('facts agree on freight',
     (SELECT sum(freight_brl) FROM fact_orders), (SELECT sum(freight_brl) FROM fact_order_items))
)
SELECT test_name,
       coalesce(one, 0)::decimal(22,2) AS left_value,
       coalesce(other, 0)::decimal(22,2) AS right_value,
       (right_value - left_value)::decimal(22,2) AS difference,
       if(difference = 0, 'PASS', 'FAIL') AS result
FROM sides
