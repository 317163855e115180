-- The ordered pairs of different sellers that meet in an order. Meant for small samples only.
-- uses: period_items
WITH sellers AS (SELECT DISTINCT order_id, seller_id FROM period_items)
SELECT order_id, a.seller_id, b.seller_id AS partner
FROM sellers a JOIN sellers b USING (order_id) WHERE a.seller_id != b.seller_id
