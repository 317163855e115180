-- uses: dim_seller, supplier_measures, supplier_abc_ranking
SELECT seller_id, city, state, abc_class AS abc_segment,
       ['Green', 'Amber', 'Red'][otd_status] AS otd_segment
FROM dim_seller
LEFT JOIN supplier_measures USING (seller_id)
LEFT JOIN supplier_abc_ranking USING (seller_id)
