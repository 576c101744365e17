-- Per landed web file: first arrival, deliveries, rows, newest valid event
-- time, lag and out-of-order landing, in DuckDB SQL.
WITH f AS (
    SELECT source_file, min(arrived_at) AS first_arrived_at, count(*) AS deliveries
    FROM input_files WHERE feed = 'web' GROUP BY source_file
), r AS (
    SELECT source_file, count(*) AS rows, max(event_ts) AS max_event_ts FROM tagged_events GROUP BY source_file
), j AS (
    SELECT f.source_file, CAST(f.first_arrived_at AS TIMESTAMP) AS first_arrived_at, f.deliveries,
        coalesce(r.rows, 0) AS rows, r.max_event_ts
    FROM f LEFT JOIN r ON f.source_file = r.source_file
)
SELECT source_file, first_arrived_at, deliveries, rows, max_event_ts,
    (epoch_us(first_arrived_at) - epoch_us(max_event_ts)) / 1e6 AS lag_seconds,
    coalesce(min(first_arrived_at) OVER (ORDER BY source_file DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < first_arrived_at, false) AS out_of_order
FROM j
