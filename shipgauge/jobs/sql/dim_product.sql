-- uses: core_products
SELECT product_id, category, weight_g FROM core_products
