-- uses: supplier_measures, supplier_abc_ranking, dim_seller
SELECT m.seller_id, state, order_items, m.revenue_brl, revenue_rank, abc_class, supplier_otd,
       avg_processing_days, supplier_complaint_rate, otd_status
FROM supplier_measures m
JOIN supplier_abc_ranking r ON m.seller_id IS NOT DISTINCT FROM r.seller_id
LEFT JOIN dim_seller s ON m.seller_id = s.seller_id
WHERE order_items >= 20
