-- Per user and UTC day of cleaned events, in DuckDB SQL.
SELECT user_id, date,
    count(event_id) AS event_count,
    count(DISTINCT session_id) AS session_count,
    coalesce(sum(CASE WHEN event_type = 'purchase' THEN purchase_value ELSE 0.0 END), 0.0) AS purchase_total,
    min(event_ts) AS first_seen,
    max(event_ts) AS last_seen
FROM clean_events
WHERE user_id IS NOT NULL
GROUP BY user_id, date
