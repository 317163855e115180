-- uses: supplier_measures
SELECT seller_id, is_relevant, late_handovers,
       nullif(late_handovers, 0) / sum(late_handovers) OVER () AS late_share,
       if(late_handovers > 0, sum(late_handovers) OVER (ORDER BY late_handovers DESC), NULL)
           / sum(late_handovers) OVER () AS cumulative_late_share
FROM supplier_measures
