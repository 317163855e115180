-- uses: core_order_items
WITH billed AS (
    SELECT order_id, count(*) AS n,
           sum(coalesce(price_brl, 0) + coalesce(freight_brl, 0)) AS amount,
           bool_or(price_brl + freight_brl IS NULL) AS unreadable
    FROM core_order_items GROUP BY order_id
), parsed AS (
    SELECT order_id, if(regexp_full_match(payment_value, ' *[+-]?(\d+\.?\d*|\.\d+) *'),
                        try_cast(payment_value AS decimal(12,2)), NULL) AS amount
    FROM raw_order_payments
), paid AS (
    SELECT order_id, count(*) AS n, sum(amount) AS amount, bool_or(amount IS NULL) AS unreadable
    FROM parsed GROUP BY order_id
), ids AS (
    SELECT order_id FROM raw_orders
    UNION SELECT order_id FROM billed UNION SELECT order_id FROM paid
)
SELECT order_id, (order_id IN (SELECT order_id FROM raw_orders)) IS TRUE AS is_listed,
       coalesce(billed.n, 0) AS order_items, coalesce(paid.n, 0) AS payments,
       coalesce(billed.amount, 0)::decimal(22,2) AS billed_brl,
       coalesce(paid.amount, 0)::decimal(22,2) AS paid_brl,
       (paid_brl - billed_brl)::decimal(22,2) AS difference_brl,
       CASE WHEN payments = 0 THEN 'no_payment'
            WHEN order_items = 0 THEN 'no_items'
            WHEN billed.unreadable OR paid.unreadable THEN 'unreadable'
            ELSE ['underpaid', 'match', 'overpaid'][sign(difference_brl) + 2] END AS result
FROM ids LEFT JOIN billed USING (order_id) LEFT JOIN paid USING (order_id)
WHERE order_id IS NOT NULL
