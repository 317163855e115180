-- uses: fact_orders, fact_order_items, calendar_activity, dim_seller, dim_customer, dim_product
WITH rules(rule, table_name, column_name, dimension) AS (VALUES
    ('key', 'dim_date', 'calendar_date', NULL), ('key', 'dim_customer', 'customer_id', NULL),
    ('key', 'dim_seller', 'seller_id', NULL), ('key', 'dim_product', 'product_id', NULL),
    ('key', 'fact_orders', 'order_id', NULL),
    ('key', 'fact_order_items', 'order_id,order_item_id', NULL),
    ('link', 'fact_orders', 'purchase_date', 'dim_date'),
    ('link', 'fact_orders', 'customer_id', 'dim_customer'),
    ('link', 'fact_order_items', 'purchase_date', 'dim_date'),
    ('link', 'fact_order_items', 'customer_id', 'dim_customer'),
    ('link', 'fact_order_items', 'seller_id', 'dim_seller'),
    ('link', 'fact_order_items', 'product_id', 'dim_product')
), cells(table_name, column_name, value, revenue) AS (
    SELECT 'dim_date', 'calendar_date', calendar_date::text, 0 FROM calendar_activity
    UNION ALL SELECT 'dim_customer', 'customer_id', customer_id, 0 FROM dim_customer
    UNION ALL SELECT 'dim_seller', 'seller_id', seller_id, 0 FROM dim_seller
    UNION ALL SELECT 'dim_product', 'product_id', product_id, 0 FROM dim_product
    UNION ALL
    SELECT 'fact_orders', unnest(['order_id', 'purchase_date', 'customer_id']),
           unnest([order_id, purchase_date::text, customer_id]), order_value_brl
    FROM fact_orders
    UNION ALL
    SELECT 'fact_order_items',
           unnest(['order_id,order_item_id', 'purchase_date', 'customer_id',
                   'seller_id', 'product_id']),
           unnest([order_item_id || ':' || order_id, purchase_date::text, customer_id,
                   seller_id, product_id]),
           price_brl
    FROM fact_order_items
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) AS copies FROM cells
), judged AS (
    SELECT *, value IS NULL OR if(rule = 'key', copies > 1, NOT EXISTS (
        FROM cells member WHERE member.table_name = dimension AND member.value = counted.value
    )) AS fails
    FROM rules LEFT JOIN counted USING (table_name, column_name)
)
SELECT rule, table_name, column_name, count(copies) AS total_rows,
       count(copies) FILTER (fails) AS failed_rows,
       count(copies) FILTER (value IS NULL) AS null_rows,
       count(DISTINCT value) FILTER (fails) AS failed_values,
       coalesce(sum(revenue) FILTER (fails), 0)::decimal(22,2) AS failed_revenue_brl,
       if(failed_rows = 0, 'PASS', 'FAIL') AS result
FROM judged GROUP BY rule, table_name, column_name
