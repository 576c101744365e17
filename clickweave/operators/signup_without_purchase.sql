-- Users who signed up and never purchased, in DuckDB SQL.
WITH u AS (
    SELECT user_id, min(event_ts) FILTER (WHERE event_type = 'signup') AS first_signup_ts,
        count(*) FILTER (WHERE event_type = 'purchase') AS purchases
    FROM clean_events WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT u.user_id, u.first_signup_ts, count(*) FILTER (WHERE c.event_ts > u.first_signup_ts) AS events_after_signup
FROM u JOIN clean_events c ON c.user_id = u.user_id
WHERE u.first_signup_ts IS NOT NULL AND u.purchases = 0
GROUP BY u.user_id, u.first_signup_ts
