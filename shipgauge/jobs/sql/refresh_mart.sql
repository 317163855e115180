-- uses: fact_orders, fact_order_items, dq_report, calendar_activity
-- uses: dim_seller, core_customers, core_products
WITH stored(table_name, cells, revenue, purchase_date) AS (
    SELECT 'fact_orders', [UNPACK(COLUMNS(*)::text)], order_value_brl, purchase_date
    FROM fact_orders
    UNION ALL
    SELECT 'fact_order_items', [UNPACK(COLUMNS(*)::text)], price_brl, purchase_date
    FROM fact_order_items
    UNION ALL
    SELECT 'dq_checks', [UNPACK(COLUMNS(* EXCLUDE (failed_pct))::text)], NULL, NULL FROM dq_report
    UNION ALL
    SELECT 'dim_date', [UNPACK(COLUMNS(* EXCLUDE (orders, revenue_brl))::text)], NULL, NULL
    FROM calendar_activity
    UNION ALL
    SELECT 'dim_seller', [seller_id, city, state], NULL, NULL FROM dim_seller
    UNION ALL
    SELECT 'dim_customer', [customer_id, customer_unique_id, city, state], NULL, NULL
    FROM core_customers
    UNION ALL
    SELECT 'dim_product', [product_id, category, weight_g::text], NULL, NULL FROM core_products
), names(table_name) AS (VALUES
    ('fact_orders'), ('fact_order_items'), ('dq_checks'), ('dim_date'),
    ('dim_seller'), ('dim_customer'), ('dim_product')
)
SELECT table_name, count(cells) AS row_count,
       coalesce(sum(len(cells) - list_count(cells)), 0)::bigint AS null_cells,
       sum(revenue)::decimal(22,2) AS revenue_brl,
       min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM names LEFT JOIN stored USING (table_name) GROUP BY table_name
