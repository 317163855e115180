-- uses: core_order_items
SELECT 9 AS check_id, order_id, order_item_id, seller_id, price_brl
FROM core_order_items WHERE (price_brl > 0) IS NOT TRUE
UNION ALL
SELECT 13, order_id, order_item_id, seller_id, price_brl
FROM core_order_items ANTI JOIN raw_sellers USING (seller_id)
