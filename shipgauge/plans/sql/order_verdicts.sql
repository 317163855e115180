-- Each exported order and each message with each of the eight order checks.
-- uses: typed_orders
SELECT *, unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS check_id, unnest([
    order_status = 'delivered' AND delivered_customer_ts IS NULL,
    (order_id IN (SELECT order_id FROM raw_order_items)) IS NOT TRUE,
    (order_id IN (SELECT order_id FROM raw_order_reviews)) IS NOT TRUE,
    purchase_ts IS NULL,
    delivered_carrier_ts < approved_ts,
    delivered_carrier_ts < purchase_ts,
    delivered_customer_ts < delivered_carrier_ts,
    order_status != 'delivered' AND delivered_customer_ts IS NOT NULL]) AS fails
FROM typed_orders
