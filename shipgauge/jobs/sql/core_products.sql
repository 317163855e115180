-- The overrides are the English names of the two categories that the translation table lacks.
WITH overrides(product_category_name, fallback) AS (VALUES
    ('pc_gamer', 'pc_gamer'),
    ('portateis_cozinha_e_preparadores_de_alimentos', 'portable_kitchen_and_food_preparers')
), translations AS (
    SELECT DISTINCT product_category_name, product_category_name_english AS english
    FROM raw_category_translation
)
SELECT product_id, coalesce(english, fallback, 'unknown') AS category,
       (product_category_name IS NOT NULL AND english IS NULL)::int AS category_not_translated,
       if(regexp_full_match(product_weight_g, ' *[+-]?\d+ *'),
          try_cast(product_weight_g AS int), NULL) AS weight_g
FROM raw_products
LEFT JOIN translations USING (product_category_name)
LEFT JOIN overrides USING (product_category_name)
