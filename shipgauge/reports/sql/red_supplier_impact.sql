-- uses: supplier_scorecard, supplier_measures
WITH red AS (
    SELECT abc_class, m.*
    FROM supplier_scorecard s
    JOIN supplier_measures m ON s.seller_id IS NOT DISTINCT FROM m.seller_id
    WHERE s.otd_status = 3
), cohorts(cohort, suppliers, revenue, late) AS (
    SELECT 'red', count(*), sum(revenue_brl), sum(late_handovers) FROM red
    UNION ALL
    SELECT 'red_a', count(*), sum(revenue_brl), sum(late_handovers) FROM red WHERE abc_class = 'A'
)
SELECT cohort, suppliers, coalesce(revenue, 0)::decimal(22,2) AS revenue_brl,
       coalesce(revenue, 0) / (SELECT nullif(sum(m.revenue_brl), 0) FROM supplier_measures m)
           AS revenue_share,
       coalesce(late, 0)::bigint AS late_handovers,
       coalesce(late, 0) / (SELECT nullif(sum(m.late_handovers), 0) FROM supplier_measures m)
           AS late_handover_share
FROM cohorts
