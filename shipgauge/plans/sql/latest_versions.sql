-- The latest message of each order in the change feed.
-- uses: judged_orders
SELECT * FROM judged_orders
WHERE update_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
