-- Per UTC day: active users, events, sessions, events per user, in DuckDB SQL.
SELECT date, count(DISTINCT user_id) AS active_users, count(*) AS events,
    count(DISTINCT session_id) AS sessions,
    CASE WHEN count(DISTINCT user_id) = 0 THEN 0.0
         ELSE count(user_id) / count(DISTINCT user_id) END AS events_per_user
FROM clean_events GROUP BY date
