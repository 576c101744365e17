-- Sessions rebuilt from 30-minute inactivity gaps, in DuckDB SQL.
WITH e AS (
    SELECT user_id, event_ts,
        lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id NULLS LAST) AS prev_ts,
        event_id
    FROM clean_events WHERE user_id IS NOT NULL
), n AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(event_ts) - epoch_us(prev_ts) > 1800000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY event_ts, event_id NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number
    FROM e
)
SELECT user_id, CAST(session_number AS BIGINT) AS session_number, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS events, (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 60000000.0 AS minutes
FROM n GROUP BY user_id, session_number
