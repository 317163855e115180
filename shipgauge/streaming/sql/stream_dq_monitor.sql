-- uses: order_verdicts
SELECT changed_at::date AS change_date, check_id,
       count(DISTINCT update_id) FILTER (fails) AS failed_rows,
       count(DISTINCT update_id) AS total_rows, failed_rows / total_rows AS failure_rate
FROM order_verdicts WHERE update_id IS NOT NULL AND check_id NOT IN (2, 3)
GROUP BY change_date, check_id
