-- uses: period_orders
WITH nodes AS (
    SELECT (2 - grouping(state) - grouping(year_month))::int AS depth, state, year_month,
           count(*) AS late_orders
    FROM period_orders WHERE delivery_on_time = 0 GROUP BY ROLLUP (state, year_month)
)
SELECT *, rank() OVER (siblings ORDER BY late_orders DESC) AS sibling_rank,
       if(depth > 0, late_orders / sum(late_orders) OVER siblings, NULL) AS parent_share
FROM nodes
WINDOW siblings AS (PARTITION BY depth, if(depth = 2, state, NULL))
