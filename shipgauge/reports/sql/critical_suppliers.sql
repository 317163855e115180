-- uses: supplier_scorecard, supplier_measures
SELECT s.seller_id, s.state, s.order_items, s.revenue_brl, s.revenue_rank, s.supplier_otd,
       late_handovers, s.avg_processing_days, s.supplier_complaint_rate
FROM supplier_scorecard s JOIN supplier_measures m ON s.seller_id IS NOT DISTINCT FROM m.seller_id
WHERE abc_class = 'A' AND s.otd_status = 3
