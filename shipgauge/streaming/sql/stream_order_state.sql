-- uses: latest_versions
SELECT order_id, update_id, changed_at, customer_id, order_status, purchase_ts, approved_ts,
       delivered_carrier_ts, delivered_customer_ts, estimated_delivery_date
FROM latest_versions
