-- uses: supplier_monthly_trend
WITH fits AS (
    SELECT seller_id, count(y) AS months,
           months >= 3 AND count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AS has_slope,
           if(has_slope, regr_slope(y, x), NULL) AS slope,
           if(has_slope AND count(DISTINCT y) > 1, corr(y, x), NULL) AS r
    FROM (SELECT seller_id, order_items AS x, avg_processing_days AS y FROM supplier_monthly_trend)
    GROUP BY seller_id HAVING sum(x) >= 20
)
SELECT seller_id, months, if(abs(slope) < 1e-9, 0, slope) AS days_per_item,
       if(abs(r) < 1e-9, 0, r) AS correlation
FROM fits
