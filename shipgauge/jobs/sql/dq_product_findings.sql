-- uses: core_products
WITH products AS (SELECT * FROM core_products JOIN raw_products USING (product_id))
SELECT 11 AS check_id, product_id, product_category_name, category
FROM products WHERE category = 'unknown'
UNION ALL
SELECT 12, product_id, product_category_name, category
FROM products WHERE category_not_translated = 1
