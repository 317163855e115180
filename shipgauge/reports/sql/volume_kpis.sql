-- uses: located_orders, handovers
WITH both_facts AS (
    SELECT true AS is_order, year_month FROM located_orders
    UNION ALL BY NAME
    SELECT false AS is_order, year_month, order_id, seller_id, price_brl, freight_brl AS freight
    FROM handovers
)
SELECT CASE grouping(year_month, left(year_month, 4)) WHEN 1 THEN 'month' WHEN 2 THEN 'year'
            ELSE 'all' END AS grain,
       if(grain = 'all', 'all', coalesce(year_month, left(year_month, 4), 'unknown')) AS period,
       count(*) FILTER (is_order) AS orders, count(*) FILTER (NOT is_order) AS order_items,
       sum(price_brl)::decimal(22,2) AS revenue_brl, sum(freight)::decimal(22,2) AS freight_brl,
       count(DISTINCT [seller_id]) FILTER (NOT is_order) AS active_suppliers,
       revenue_brl / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       freight_brl / nullif(coalesce(revenue_brl, 0) + freight_brl, 0) AS freight_share
FROM both_facts GROUP BY GROUPING SETS ((year_month), (left(year_month, 4)), ())
