-- uses: supplier_measures
WITH placed AS (
    SELECT late_handovers AS late,
           row_number() OVER (ORDER BY late_handovers DESC) <= (count(*) OVER () + 9) // 10
               AS is_top
    FROM supplier_measures
)
SELECT count(*) AS active_suppliers, count(*) FILTER (is_top) AS top_suppliers,
       coalesce(sum(late), 0)::bigint AS late_handovers,
       coalesce(sum(late) FILTER (is_top), 0)::bigint AS top_late_handovers,
       top_late_handovers / nullif(late_handovers, 0) AS top_share
FROM placed
