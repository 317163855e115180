-- uses: supplier_late_shares
SELECT (row_number() OVER (ORDER BY late_handovers DESC, seller_id NULLS LAST))::int AS position,
       seller_id, late_handovers, cumulative_late_share
FROM supplier_late_shares WHERE late_handovers > 0
QUALIFY position <= 50
