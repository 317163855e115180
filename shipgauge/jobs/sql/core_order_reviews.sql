SELECT order_id,
       min(try_cast(review_score AS int))
           FILTER (regexp_full_match(review_score, ' *[+-]?\d+ *')) AS review_score_min,
       avg(try_cast(review_score AS decimal(4,2)))
           FILTER (regexp_full_match(review_score, ' *[+-]?(\d+\.?\d*|\.\d+) *'))
           AS review_score_avg,
       count(*) AS review_count
FROM raw_order_reviews GROUP BY order_id
