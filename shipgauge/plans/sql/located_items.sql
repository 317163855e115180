-- The item fact with its customer's state and identity.
-- uses: handovers, core_customers
SELECT handovers.*, state AS customer_state, customer_unique_id
FROM handovers LEFT JOIN core_customers USING (customer_id)
