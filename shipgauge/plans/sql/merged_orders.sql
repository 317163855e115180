-- The exported orders after the change feed has been applied.
-- uses: judged_orders, latest_versions
SELECT * FROM judged_orders ANTI JOIN latest_versions USING (order_id)
UNION ALL
SELECT * FROM latest_versions
