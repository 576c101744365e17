-- One row per cleaned session, in DuckDB SQL.
WITH s AS (
    SELECT session_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
        count(*) AS event_count, count(DISTINCT user_id) AS user_count, count(DISTINCT date) AS date_count
    FROM clean_events WHERE session_id IS NOT NULL GROUP BY session_id
), m AS (
    SELECT *, round_even((epoch_us(session_end) - epoch_us(session_start)) / 60000000.0 * 100, 0) / 100 AS minutes FROM s
)
SELECT session_id, session_start, session_end, minutes AS session_duration_minutes,
    CASE WHEN minutes <= 5 THEN 'short' WHEN minutes <= 30 THEN 'medium' ELSE 'long' END AS session_duration_bucket,
    event_count, user_count, date_count
FROM m
