-- Typed orders and messages with the business rules applied.
-- uses: typed_orders
SELECT *,
       purchase_ts::date AS purchase_date,
       strftime(purchase_ts, '%Y-%m') AS year_month,
       delivered_customer_ts::date AS delivered_date,
       coalesce(order_status = 'delivered', false)::int AS is_delivered,
       coalesce(order_status IN ('canceled', 'unavailable'), false)::int AS is_canceled,
       (delivered_date - estimated_delivery_date)::int AS days_late,
       (days_late <= 0)::int AS delivery_on_time,
       if(purchase_ts <= delivered_customer_ts, delivered_date - purchase_date, NULL)::int
           AS lead_time_days
FROM typed_orders
