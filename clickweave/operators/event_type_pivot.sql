-- Per user and UTC day, counts per event type, in DuckDB SQL.
SELECT user_id, date,
    count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
    count(*) FILTER (WHERE event_type = 'click') AS clicks,
    count(*) FILTER (WHERE event_type = 'signup') AS signups,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    count(*) AS total
FROM clean_events WHERE user_id IS NOT NULL GROUP BY user_id, date
