-- Each item with each exported row of its order.
-- uses: core_order_items, judged_orders, core_order_reviews
SELECT *,
       (delivered_carrier_ts <= shipping_limit_ts)::int AS handover_on_time,
       if(approved_ts <= delivered_carrier_ts,
          delivered_carrier_ts::date - approved_ts::date, NULL)::int AS seller_processing_days,
       (review_score_min <= 2)::int AS is_complaint
FROM core_order_items
JOIN judged_orders USING (order_id)
LEFT JOIN core_order_reviews USING (order_id)
WHERE update_id IS NULL
