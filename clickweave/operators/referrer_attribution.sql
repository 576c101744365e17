-- Sessions credited to their first known referrer, in DuckDB SQL.
WITH s AS (
    SELECT session_id,
        coalesce(arg_min(referrer, (event_ts, event_id IS NULL, event_id)) FILTER (WHERE referrer IS NOT NULL), '(none)') AS referrer,
        bool_or(event_type = 'purchase') AS bought,
        sum(purchase_value) FILTER (WHERE event_type = 'purchase') AS revenue
    FROM clean_events WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT referrer, count(*) AS sessions, count(*) FILTER (WHERE bought) AS purchasing_sessions,
    coalesce(sum(revenue), 0.0) AS revenue,
    round_even(count(*) FILTER (WHERE bought) / count(*) * 1e6, 0) / 1e6 AS conversion_rate
FROM s GROUP BY referrer
