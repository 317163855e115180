-- The months of the analysis period.
SELECT first_day::date AS first_day, strftime(first_day, '%Y-%m') AS year_month
FROM generate_series(DATE '2017-01-01', DATE '2018-08-01', INTERVAL 1 MONTH) AS months(first_day)
