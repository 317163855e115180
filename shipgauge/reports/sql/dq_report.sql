-- The list gives the number, quality dimension, table and wording of each check.
-- uses: dq_order_findings, dq_item_findings, dq_product_findings
WITH checks(check_id, dimension, table_name, check_name) AS (VALUES
    (1, 'Completeness', 'orders', 'Delivered order without delivery date'),
    (2, 'Completeness', 'orders', 'Order without any item'),
    (3, 'Completeness', 'orders', 'Order without review'),
    (4, 'Validity', 'orders', 'Purchase timestamp not convertible'),
    (5, 'Consistency', 'orders', 'Handed to carrier before approval'),
    (6, 'Consistency', 'orders', 'Handed to carrier before purchase'),
    (7, 'Consistency', 'orders', 'Delivered to customer before carrier pickup'),
    (8, 'Consistency', 'orders', 'Not delivered, but delivery date set'),
    (9, 'Validity', 'order_items', 'Price missing or <= 0'),
    (10, 'Uniqueness', 'order_reviews', 'Duplicate review_id rows'),
    (11, 'Completeness', 'products', 'Product without category'),
    (12, 'Completeness', 'products', 'Category missing in translation file'),
    (13, 'Integrity', 'order_items', 'Item with unknown seller')
), sizes(table_name, total_rows) AS (VALUES
    ('orders', (SELECT count(*) FROM raw_orders)),
    ('order_items', (SELECT count(*) FROM raw_order_items)),
    ('order_reviews', (SELECT count(*) FROM raw_order_reviews)),
    ('products', (SELECT count(*) FROM raw_products))
), findings AS (
    SELECT check_id FROM dq_order_findings
    UNION ALL SELECT check_id FROM dq_item_findings
    UNION ALL SELECT check_id FROM dq_product_findings
    UNION ALL SELECT 10 FROM raw_order_reviews
              QUALIFY review_id IS NULL OR row_number() OVER (PARTITION BY review_id) > 1
)
SELECT *, ((20000 * failed_rows + total_rows) // nullif(2 * total_rows, 0) * 0.01)::decimal(6,2)
          AS failed_pct
FROM (
    SELECT checks.*, count(findings.check_id) AS failed_rows, total_rows
    FROM checks JOIN sizes USING (table_name) LEFT JOIN findings USING (check_id) GROUP BY ALL
)
