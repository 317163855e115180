-- uses: period_items, core_products
SELECT seller_id, category, count(*) AS order_items,
       count(*) / sum(count(*)) OVER (PARTITION BY seller_id) AS item_share,
       avg(handover_on_time) AS supplier_otd,
       rank() OVER (PARTITION BY seller_id ORDER BY count(*) DESC) AS category_rank
FROM period_items LEFT JOIN core_products USING (product_id)
GROUP BY seller_id, category
