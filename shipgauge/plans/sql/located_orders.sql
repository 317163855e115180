-- The order fact with its purchase month and its customer's address.
-- uses: fact_orders, core_customers
SELECT *, strftime(purchase_date, '%Y-%m') AS year_month
FROM fact_orders LEFT JOIN core_customers USING (customer_id)
