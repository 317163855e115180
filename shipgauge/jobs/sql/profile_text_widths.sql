WITH maxima AS (
    SELECT 'orders' AS table_name, coalesce(max(length(COLUMNS(*))), 0) FROM raw_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, coalesce(max(length(COLUMNS(*))), 0) FROM raw_order_items
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, coalesce(max(length(COLUMNS(*))), 0) FROM raw_customers
    UNION ALL BY NAME
    SELECT 'sellers' AS table_name, coalesce(max(length(COLUMNS(*))), 0) FROM raw_sellers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, coalesce(max(length(COLUMNS(*))), 0) FROM raw_products
    UNION ALL BY NAME
    SELECT 'order_reviews' AS table_name, coalesce(max(length(COLUMNS(*))), 0)
    FROM raw_order_reviews
    UNION ALL BY NAME
    SELECT 'order_payments' AS table_name, coalesce(max(length(COLUMNS(*))), 0)
    FROM raw_order_payments
    UNION ALL BY NAME
    SELECT 'category_translation' AS table_name, coalesce(max(length(COLUMNS(*))), 0)
    FROM raw_category_translation
    UNION ALL BY NAME
    SELECT 'geolocation' AS table_name, coalesce(max(length(COLUMNS(*))), 0) FROM raw_geolocation
)
SELECT table_name, column_name, longest::int AS longest,
       least(4000, greatest(50, (3 * longest + 1) // 2))::int AS width
FROM maxima UNPIVOT (longest FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
