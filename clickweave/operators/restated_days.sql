-- Daily figures before and after the late re-delivery batch, for dates that gain events, in DuckDB SQL.
SELECT date, count(*) FILTER (known) AS events_before,
    count(DISTINCT user_id) FILTER (known) AS users_before,
    count(DISTINCT session_id) FILTER (known) AS sessions_before,
    count(*) FILTER (known AND event_type = 'purchase') AS purchases_before,
    coalesce(sum(purchase_value) FILTER (known AND event_type = 'purchase'), 0.0) AS revenue_before,
    count(*) AS events_after, count(DISTINCT user_id) AS users_after, count(DISTINCT session_id) AS sessions_after,
    count(*) FILTER (event_type = 'purchase') AS purchases_after,
    coalesce(sum(purchase_value) FILTER (event_type = 'purchase'), 0.0) AS revenue_after
FROM (SELECT *, source_file IN (SELECT source_file FROM raw_events) AS known FROM cleaned_rows)
GROUP BY date HAVING NOT bool_and(known)
