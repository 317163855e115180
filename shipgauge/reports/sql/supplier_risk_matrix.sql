-- uses: supplier_measures
SELECT seller_id, revenue_brl, supplier_otd, supplier_complaint_rate,
       ['ok', 'late', 'complaints', 'critical'][
           1 + (supplier_otd < 0.90)::int + 2 * (supplier_complaint_rate > 0.12)::int] AS quadrant
FROM supplier_measures WHERE order_items >= 20
