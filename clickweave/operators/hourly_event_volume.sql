-- Per event type, UTC day and hour of cleaned events, in DuckDB SQL.
SELECT event_type, date, hour,
    count(event_id) AS event_count,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT session_id) AS unique_sessions
FROM clean_events
GROUP BY event_type, date, hour
