-- uses: core_customers
SELECT customer_id, customer_unique_id, city, state FROM core_customers
