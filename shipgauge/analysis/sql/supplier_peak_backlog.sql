-- uses: period_items
WITH events AS (
    SELECT seller_id, unnest([approved_ts, delivered_carrier_ts]) AS instant,
           unnest([1, -1]) AS step
    FROM period_items WHERE approved_ts < delivered_carrier_ts
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY seller_id ORDER BY instant) AS open_items FROM events
)
SELECT seller_id, count(*) // 2 AS timed_items, max(open_items)::bigint AS peak_open_items,
       first(instant ORDER BY open_items DESC, instant) AS peak_at
FROM levels GROUP BY seller_id
