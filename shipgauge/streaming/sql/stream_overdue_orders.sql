-- uses: latest_versions
SELECT * FROM (
    SELECT order_id, order_status, estimated_delivery_date,
           ((SELECT max(changed_at)::date FROM order_updates) - estimated_delivery_date)::int
               AS days_overdue,
           if(delivered_carrier_ts IS NULL, 'supplier', 'carrier') AS waiting_on
    FROM latest_versions
    WHERE delivered_customer_ts IS NULL
      AND coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
)
WHERE days_overdue > 0
