-- Cart sessions and abandoned ones per start date, in DuckDB SQL.
WITH s AS (
    SELECT session_id, min(event_ts) AS start_ts,
        bool_or(page IN ('/basket', '/pay', '/pay/done')) AS cart,
        bool_or(event_type = 'purchase') AS bought
    FROM clean_events WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT CAST(start_ts AS DATE) AS date, count(*) AS cart_sessions,
    count(*) FILTER (WHERE NOT bought) AS abandoned_sessions,
    round_even(count(*) FILTER (WHERE NOT bought) / count(*) * 1e6, 0) / 1e6 AS abandonment_rate
FROM s WHERE cart GROUP BY 1
