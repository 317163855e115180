WITH counted(key_column, key_value, row_count, distinct_rows) AS (
    SELECT 'orders.order_id', order_id, count(*), count(DISTINCT o) FROM raw_orders o GROUP BY ALL
    UNION ALL
    SELECT 'order_reviews.review_id', review_id, count(*), count(DISTINCT r)
    FROM raw_order_reviews r GROUP BY ALL
    UNION ALL
    SELECT 'sellers.seller_id', seller_id, count(*), count(DISTINCT s)
    FROM raw_sellers s GROUP BY ALL
)
SELECT *, if(key_value IS NULL, row_count, row_count - 1) AS surplus_rows
FROM counted WHERE row_count > 1 OR key_value IS NULL
