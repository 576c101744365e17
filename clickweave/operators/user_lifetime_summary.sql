-- Per user over all cleaned events, in DuckDB SQL.
SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
    count(DISTINCT date) AS active_days, count(*) AS events, count(DISTINCT session_id) AS sessions,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    coalesce(sum(CASE WHEN event_type = 'purchase' THEN purchase_value ELSE 0.0 END), 0.0) AS purchase_total
FROM clean_events WHERE user_id IS NOT NULL GROUP BY user_id
