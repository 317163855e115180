-- The items of each order, summed up.
-- uses: core_order_items
SELECT order_id, count(*) AS item_count,
       sum(price_brl)::decimal(22,2) AS order_value_brl,
       sum(freight_brl)::decimal(22,2) AS freight_brl
FROM core_order_items GROUP BY order_id
