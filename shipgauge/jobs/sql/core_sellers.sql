SELECT seller_id, seller_zip_code_prefix AS zip_prefix, seller_city AS city,
       upper(seller_state) AS state
FROM raw_sellers
