-- uses: supplier_abc_ranking, dim_seller
SELECT * EXCLUDE (global_abc_class),
       CASE WHEN cumulative_share <= 0.80 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B'
            WHEN cumulative_share IS NOT NULL THEN 'C' END AS abc_class,
       global_abc_class
FROM (
    SELECT seller_id, state, revenue_brl, dense_rank() OVER by_revenue AS revenue_rank,
           if(revenue_brl IS NULL, NULL, sum(100 * revenue_brl) OVER by_revenue)::hugeint
               / nullif(sum(100 * revenue_brl) OVER (PARTITION BY state), 0)::hugeint
               AS cumulative_share,
           abc_class AS global_abc_class
    FROM supplier_abc_ranking LEFT JOIN dim_seller USING (seller_id)
    WINDOW by_revenue AS (PARTITION BY state ORDER BY coalesce(revenue_brl, 0) DESC)
)
