-- The items of the analysis period.
-- uses: located_items
SELECT * FROM located_items WHERE purchase_date BETWEEN '2017-01-01' AND '2018-08-31'
