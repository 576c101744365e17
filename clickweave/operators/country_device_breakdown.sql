-- Per country, device and UTC day of cleaned events, in DuckDB SQL.
SELECT country_code, device_type, date,
    count(event_id) AS event_count,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
    count(DISTINCT user_id) AS unique_users
FROM clean_events
GROUP BY country_code, device_type, date
