-- uses: period_items, supplier_links
WITH items AS (
    SELECT *, order_id IN (SELECT order_id FROM supplier_links) AS is_shared FROM period_items
), met AS (
    SELECT seller_id, count(DISTINCT partner) AS partners FROM supplier_links GROUP BY seller_id
)
SELECT seller_id,
       count(*) FILTER (is_shared) AS shared_items, count(*) FILTER (NOT is_shared) AS solo_items,
       avg(handover_on_time) FILTER (is_shared) AS shared_otd,
       avg(handover_on_time) FILTER (NOT is_shared) AS solo_otd, partners
FROM items JOIN met USING (seller_id) GROUP BY seller_id, partners
