-- uses: typed_orders
SELECT * EXCLUDE (update_id, changed_at) FROM typed_orders WHERE update_id IS NULL
