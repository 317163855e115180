-- uses: core_orders, core_order_items, core_customers, core_sellers
-- uses: core_products, core_order_reviews
WITH filled AS (
    SELECT 'core_orders' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM core_orders
    UNION ALL BY NAME
    SELECT 'core_order_items' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM core_order_items
    UNION ALL BY NAME
    SELECT 'core_customers' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM core_customers
    UNION ALL BY NAME
    SELECT 'core_sellers' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM core_sellers
    UNION ALL BY NAME
    SELECT 'core_products' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM core_products
    UNION ALL BY NAME
    SELECT 'core_order_reviews' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM core_order_reviews
)
SELECT view_name, column_name, row_count, row_count - present AS null_count
FROM filled UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (view_name, row_count))))
