-- uses: fact_order_items
WITH months AS (
    SELECT seller_id, date_trunc('month', purchase_date) AS first_day,
           sum(price_brl)::decimal(22,2) AS revenue
    FROM fact_order_items GROUP BY ALL
)
SELECT coalesce(this.seller_id, earlier.seller_id) AS seller_id,
       strftime(coalesce(this.first_day, earlier.first_day + INTERVAL 1 YEAR), '%Y-%m')
           AS year_month,
       this.revenue AS revenue_brl, earlier.revenue AS revenue_py_brl,
       (coalesce(revenue_brl, 0) - revenue_py_brl) / nullif(revenue_py_brl, 0) AS revenue_yoy
FROM months this FULL JOIN months earlier
  ON this.seller_id IS NOT DISTINCT FROM earlier.seller_id
 AND this.first_day = earlier.first_day + INTERVAL 1 YEAR
WHERE year_month BETWEEN '2017-01' AND '2018-08'
