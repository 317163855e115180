-- uses: period_items, dim_seller
SELECT state AS seller_state, customer_state, count(*) AS order_items,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (delivery_on_time = 0) AS late_orders,
       avg(handover_on_time) AS supplier_otd, avg(delivery_on_time) AS delivery_otd,
       avg(is_complaint) AS supplier_complaint_rate, sum(freight_brl)::decimal(22,2) AS freight_brl
FROM period_items LEFT JOIN dim_seller USING (seller_id) GROUP BY state, customer_state
