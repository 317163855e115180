-- uses: supplier_abc_ranking
SELECT abc_class, count(*) AS suppliers, count(*) / sum(count(*)) OVER () AS supplier_share,
       sum(r.revenue_brl)::decimal(22,2) AS revenue_brl,
       sum(r.revenue_brl) / nullif(sum(sum(r.revenue_brl)) OVER (), 0) AS revenue_share
FROM supplier_abc_ranking r GROUP BY abc_class
