-- Exported orders (without an update_id) and messages of the change feed, typed alike.
WITH versions AS (
    SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM order_updates
), parsed AS (
    SELECT *, list_transform(
        [trim(order_purchase_timestamp, ' '), trim(order_approved_at, ' '),
         trim(order_delivered_carrier_date, ' '), trim(order_delivered_customer_date, ' ')],
        lambda t: CASE
            WHEN t LIKE '0000%' THEN NULL
            WHEN regexp_full_match(t, '9999-12-31 23:59:59\.\d+') THEN t[:19]::timestamp
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
            THEN try_cast(t[:19] AS timestamp) + to_seconds(regexp_matches(t, '\.[5-9]')::int)
        END) AS times
    FROM versions
)
SELECT update_id, changed_at, order_id, customer_id,
       lower(trim(order_status, ' ')) AS order_status,
       times[1] AS purchase_ts, times[2] AS approved_ts,
       times[3] AS delivered_carrier_ts, times[4] AS delivered_customer_ts,
       CASE WHEN regexp_matches(order_estimated_delivery_date, '^\d{4}-\d\d-\d\d')
             AND order_estimated_delivery_date NOT LIKE '0000%'
            THEN try_cast(order_estimated_delivery_date[:10] AS date)
       END AS estimated_delivery_date
FROM parsed
