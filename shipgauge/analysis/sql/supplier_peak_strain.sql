-- uses: fact_order_items
WITH items AS (
    SELECT seller_id, purchase_date >= '2017-11-24' AS is_after,
           seller_processing_days AS days, handover_on_time AS on_time
    FROM fact_order_items WHERE purchase_date BETWEEN '2017-08-26' AND '2018-02-21'
)
SELECT seller_id,
       count(*) FILTER (NOT is_after) AS items_before, count(*) FILTER (is_after) AS items_after,
       avg(days) FILTER (NOT is_after) AS processing_before,
       avg(days) FILTER (is_after) AS processing_after,
       avg(on_time) FILTER (NOT is_after) AS otd_before,
       avg(on_time) FILTER (is_after) AS otd_after,
       coalesce(items_before < items_after AND processing_before < processing_after
                AND otd_before > otd_after, false) AS is_strained
FROM items GROUP BY seller_id HAVING count(*) >= 20
