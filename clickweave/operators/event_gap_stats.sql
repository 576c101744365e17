-- Gaps between consecutive events per user and UTC day, in DuckDB SQL.
WITH g AS (
    SELECT user_id, date,
        (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY user_id, date ORDER BY event_ts, event_id NULLS LAST))) / 1e6 AS gap
    FROM clean_events WHERE user_id IS NOT NULL
)
SELECT user_id, date, count(gap) AS gaps, avg(gap) AS mean_gap_seconds, max(gap) AS max_gap_seconds,
    quantile_cont(gap, 0.5) AS median_gap_seconds
FROM g WHERE gap IS NOT NULL GROUP BY user_id, date
