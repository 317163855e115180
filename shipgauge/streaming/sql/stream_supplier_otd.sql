-- uses: supplier_measures
SELECT seller_id, order_items, late_handovers, revenue_brl, supplier_otd, otd_status, is_relevant
FROM supplier_measures
