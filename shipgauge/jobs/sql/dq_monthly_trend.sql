-- uses: order_verdicts
SELECT strftime(purchase_ts, '%Y-%m') AS year_month, check_id,
       count(*) FILTER (fails) AS failed_rows, count(*) AS total_rows,
       failed_rows / total_rows AS failure_rate
FROM order_verdicts WHERE update_id IS NULL
GROUP BY year_month, check_id HAVING failed_rows > 0
