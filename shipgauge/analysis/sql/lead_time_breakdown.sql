-- uses: judged_orders
SELECT year_month, delivery_on_time, count(*) AS orders,
       avg(approved_ts::date - purchase_date) AS approval_days,
       avg(delivered_carrier_ts::date - approved_ts::date) AS supplier_days,
       avg(delivered_date - delivered_carrier_ts::date) AS carrier_days
FROM judged_orders
WHERE update_id IS NULL AND delivery_on_time IS NOT NULL
  AND purchase_date BETWEEN '2017-01-01' AND '2018-08-31'
  AND approved_ts::date BETWEEN purchase_date AND delivered_carrier_ts::date
  AND delivered_carrier_ts::date <= delivered_date
GROUP BY year_month, delivery_on_time
