-- uses: dq_report
SELECT coalesce(dimension, 'all') AS dimension, count(*) AS checks,
       count(*) FILTER (r.failed_rows > 0) AS checks_failed,
       sum(r.failed_rows)::bigint AS failed_rows, sum(total_rows)::bigint AS checked_rows,
       sum(r.failed_rows) / nullif(checked_rows, 0) AS failure_rate,
       1 - coalesce(failure_rate, 0) AS dq_score
FROM dq_report r GROUP BY ROLLUP (r.dimension)
