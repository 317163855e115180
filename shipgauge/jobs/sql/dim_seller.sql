-- Each listed seller once.
-- uses: core_sellers
SELECT DISTINCT seller_id, city, state FROM core_sellers
