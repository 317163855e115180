WITH trimmed AS (
    SELECT order_id, product_id, seller_id, trim(order_item_id, ' ') AS item_no,
           trim(shipping_limit_date, ' ') AS t,
           list_transform([trim(price, ' '), trim(freight_value, ' ')], lambda amount:
               if(regexp_full_match(amount, '[+-]?\d*\.?\d*') AND regexp_matches(amount, '\d'),
                  try_cast(amount AS decimal(12,2)), NULL)) AS amounts
    FROM raw_order_items
)
SELECT order_id,
       if(regexp_full_match(item_no, '[+-]?\d+'), try_cast(item_no AS int), NULL) AS order_item_id,
       product_id, seller_id,
       CASE
           WHEN t LIKE '0000%' THEN NULL
           WHEN regexp_full_match(t, '9999-12-31 23:59:59\.\d+') THEN t[:19]::timestamp
           WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
           THEN try_cast(t[:19] AS timestamp) + to_seconds(regexp_matches(t, '\.[5-9]')::int)
       END AS shipping_limit_ts,
       amounts[1] AS price_brl, amounts[2] AS freight_brl
FROM trimmed
