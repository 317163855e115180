-- uses: handovers
SELECT order_id, order_item_id, product_id, seller_id, customer_id, order_status, purchase_date,
       price_brl, freight_brl, handover_on_time, seller_processing_days, delivery_on_time,
       review_score_min, is_complaint
FROM handovers
