-- uses: period_orders, period_items
SELECT * FROM (
    SELECT state, year_month, count(*) AS orders, avg(delivery_on_time) AS customer_otd,
           avg(is_complaint) AS complaint_rate, avg(is_canceled) AS cancellation_rate
    FROM period_orders GROUP BY state, year_month
) cell, LATERAL (
    SELECT count(*) AS order_items, count(DISTINCT [seller_id]) AS active_suppliers,
           sum(price_brl)::decimal(22,2) AS revenue_brl, avg(handover_on_time) AS supplier_otd
    FROM period_items i
    WHERE i.year_month = cell.year_month AND customer_state IS NOT DISTINCT FROM cell.state
)
