-- uses: supplier_segments, supplier_measures
SELECT coalesce(abc, 'all') AS abc_segment, coalesce(otd, 'all') AS otd_segment,
       count(*) AS suppliers, count(*) FILTER (order_items >= 20) AS relevant_suppliers
FROM (
    SELECT coalesce(abc_segment, 'none') AS abc, coalesce(otd_segment, 'none') AS otd, order_items
    FROM supplier_segments LEFT JOIN supplier_measures USING (seller_id)
)
GROUP BY CUBE (abc, otd)
