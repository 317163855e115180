-- uses: order_verdicts
SELECT check_id, order_id, order_status FROM order_verdicts WHERE fails AND update_id IS NULL
