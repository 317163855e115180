-- uses: supplier_abc_ranking, supplier_scorecard
SELECT count(*) FILTER (abc_class = 'A') AS a_suppliers,
       count(*) FILTER (abc_class = 'B') AS b_suppliers,
       count(*) FILTER (abc_class = 'C') AS c_suppliers,
       (SELECT count(*) FROM supplier_scorecard) AS relevant_suppliers,
       (SELECT count(*) FROM supplier_scorecard WHERE otd_status = 3) AS red_relevant_suppliers
FROM supplier_abc_ranking
