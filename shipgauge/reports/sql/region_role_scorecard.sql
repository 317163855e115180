-- uses: period_items, dim_seller
WITH suppliers AS (
    SELECT seller_id, count(*) AS order_items, sum(price_brl)::decimal(22,2) AS revenue_brl,
           sum(handover_on_time) / count(handover_on_time) AS supplier_otd,
           avg(seller_processing_days) AS avg_processing_days,
           avg(is_complaint) AS supplier_complaint_rate
    FROM period_items WHERE customer_state = 'SP' GROUP BY seller_id
), ranked AS (
    SELECT *, dense_rank() OVER by_revenue AS revenue_rank,
           if(revenue_brl IS NULL, NULL, sum(100 * revenue_brl) OVER by_revenue)::hugeint
               / nullif(sum(100 * revenue_brl) OVER (), 0)::hugeint AS reached
    FROM suppliers
    WINDOW by_revenue AS (ORDER BY coalesce(revenue_brl, 0) DESC)
)
SELECT seller_id, state, order_items, revenue_brl, revenue_rank,
       ['A', 'B', 'C'][1 + (reached > 0.80)::int + (reached > 0.95)::int] AS abc_class,
       supplier_otd, avg_processing_days, supplier_complaint_rate,
       3 - (supplier_otd >= 0.90)::int - (supplier_otd >= 0.95)::int AS otd_status
FROM ranked LEFT JOIN dim_seller USING (seller_id)
WHERE order_items >= 20
