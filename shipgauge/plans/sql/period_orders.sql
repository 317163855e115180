-- The orders of the analysis period.
-- uses: located_orders
SELECT * FROM located_orders WHERE purchase_date BETWEEN '2017-01-01' AND '2018-08-31'
