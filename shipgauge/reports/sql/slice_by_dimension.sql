-- uses: located_orders, located_items, dim_seller, core_products
WITH slices(slice_name) AS (VALUES
    ('none'), ('date'), ('customer'), ('seller'), ('product'), ('all')
)
SELECT * FROM slices, LATERAL (
    SELECT count(*) AS orders FROM located_orders
    WHERE (slice_name NOT IN ('date', 'all') OR purchase_date BETWEEN '2017-01-01' AND '2018-08-31')
      AND (slice_name NOT IN ('customer', 'all') OR state = 'SP')
), LATERAL (
    SELECT count(*) AS order_items, sum(price_brl)::decimal(22,2) AS revenue_brl
    FROM located_items
    LEFT JOIN dim_seller USING (seller_id)
    LEFT JOIN core_products USING (product_id)
    WHERE (slice_name NOT IN ('date', 'all') OR purchase_date BETWEEN '2017-01-01' AND '2018-08-31')
      AND (slice_name NOT IN ('customer', 'all') OR customer_state = 'SP')
      AND (slice_name NOT IN ('seller', 'all') OR state = 'SP')
      AND (slice_name NOT IN ('product', 'all') OR weight_g >= 1000)
)
