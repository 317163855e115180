-- uses: period_items
WITH quarters AS (
    SELECT seller_id, date_trunc('quarter', purchase_date) AS first_day, count(*) AS order_items,
           sum(price_brl)::decimal(22,2) AS revenue_brl,
           sum(handover_on_time) / count(handover_on_time) AS otd
    FROM period_items GROUP BY seller_id, first_day
), shares AS (
    SELECT *, if(revenue_brl IS NULL, NULL,
                 sum(100 * revenue_brl) OVER (peers ORDER BY revenue_brl DESC))::hugeint
              / nullif(sum(100 * revenue_brl) OVER peers, 0)::hugeint AS reached
    FROM quarters WINDOW peers AS (PARTITION BY first_day)
), graded AS (
    SELECT *, ['A', 'B', 'C'][1 + (reached > 0.80)::int + (reached > 0.95)::int] AS abc_class,
           3 - (otd >= 0.90)::int - (otd >= 0.95)::int AS otd_status
    FROM shares
)
SELECT q.seller_id, year(q.first_day) || '-Q' || quarter(q.first_day) AS year_quarter,
       q.order_items, q.revenue_brl, q.abc_class, q.otd_status,
       p.abc_class AS previous_abc_class, p.otd_status AS previous_otd_status
FROM graded q LEFT JOIN graded p
  ON q.seller_id IS NOT DISTINCT FROM p.seller_id AND q.first_day = p.first_day + INTERVAL 3 MONTH
