-- uses: period_items
SELECT handover_on_time, delivery_on_time, count(*) AS order_items,
       count(*) / sum(count(*)) OVER () AS item_share, count(DISTINCT order_id) AS orders,
       sum(price_brl)::decimal(22,2) AS revenue_brl, avg(is_complaint) AS supplier_complaint_rate
FROM period_items GROUP BY handover_on_time, delivery_on_time
