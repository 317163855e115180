-- uses: supplier_measures, dim_seller
SELECT seller_id, city, state, order_items, revenue_brl, supplier_otd, late_handovers,
       avg_processing_days, supplier_complaint_rate
FROM supplier_measures LEFT JOIN dim_seller USING (seller_id)
