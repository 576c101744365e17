-- Complete hourly series per type with trailing 24-hour totals, in DuckDB SQL.
WITH c AS (
    SELECT event_type, CAST(date AS TIMESTAMP) + to_hours(hour) AS hour_start, sum(event_count) AS event_count
    FROM hourly_event_volume GROUP BY 1, 2
), b AS (SELECT event_type, min(hour_start) AS lo, max(hour_start) AS hi FROM c GROUP BY 1),
g AS (SELECT event_type, unnest(range(lo, hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start FROM b)
SELECT g.event_type, g.hour_start, coalesce(c.event_count, 0) AS event_count,
    sum(coalesce(c.event_count, 0)) OVER (PARTITION BY g.event_type ORDER BY g.hour_start ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS trailing_24h
FROM g LEFT JOIN c USING (event_type, hour_start)
