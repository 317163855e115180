-- uses: supplier_measures
SELECT *, CASE WHEN cumulative_share <= 0.80 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B'
               WHEN cumulative_share IS NOT NULL THEN 'C' END AS abc_class
FROM (
    SELECT seller_id, revenue_brl, dense_rank() OVER by_revenue AS revenue_rank,
           if(revenue_brl IS NULL, NULL, sum(100 * revenue_brl) OVER by_revenue)::hugeint
               / nullif(sum(100 * revenue_brl) OVER (), 0)::hugeint AS cumulative_share
    FROM supplier_measures
    WINDOW by_revenue AS (ORDER BY coalesce(revenue_brl, 0) DESC)
)
