-- uses: core_orders
WITH statuses AS (
    SELECT order_status AS subject, count(*) AS orders,
           count(*) - count(order_approved_at) AS missing_approved,
           count(*) - count(order_delivered_carrier_date) AS missing_carrier,
           count(*) - count(order_delivered_customer_date) AS missing_customer
    FROM raw_orders GROUP BY order_status
)
SELECT metric, subject, metric_value
FROM statuses UNPIVOT (metric_value FOR metric IN (COLUMNS(* EXCLUDE (subject))))
UNION ALL VALUES
    ('row_count', 'orders', (SELECT count(*) FROM raw_orders)),
    ('row_count', 'order_items', (SELECT count(*) FROM raw_order_items)),
    ('row_count', 'customers', (SELECT count(*) FROM raw_customers)),
    ('row_count', 'sellers', (SELECT count(*) FROM raw_sellers)),
    ('row_count', 'products', (SELECT count(*) FROM raw_products)),
    ('row_count', 'order_reviews', (SELECT count(*) FROM raw_order_reviews)),
    ('row_count', 'order_payments', (SELECT count(*) FROM raw_order_payments)),
    ('row_count', 'category_translation', (SELECT count(*) FROM raw_category_translation)),
    ('duplicates', 'orders.order_id', (SELECT count(*) - count(DISTINCT order_id) FROM raw_orders)),
    ('duplicates', 'order_reviews.review_id',
     (SELECT count(*) - count(DISTINCT review_id) FROM raw_order_reviews)),
    ('duplicates', 'sellers.seller_id',
     (SELECT count(*) - count(DISTINCT seller_id) FROM raw_sellers)),
    ('invalid_purchase_ts', 'orders',
     (SELECT count(order_purchase_timestamp) FROM raw_orders)
     - (SELECT count(purchase_ts) FROM core_orders)),
    ('delivered_before_purchase', 'orders',
     (SELECT count(*) FROM core_orders WHERE delivered_customer_ts < purchase_ts)),
    ('carrier_before_approval', 'orders',
     (SELECT count(*) FROM core_orders WHERE delivered_carrier_ts < approved_ts)),
    ('items_without_seller', 'order_items',
     (SELECT count(*) FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id))),
    ('items_without_product', 'order_items',
     (SELECT count(*) FROM raw_order_items ANTI JOIN raw_products USING (product_id)))
