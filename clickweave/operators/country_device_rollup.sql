-- Events, purchases and users over every subset of country, device, date, in DuckDB SQL.
SELECT country_code, device_type, date,
    CAST(grouping(country_code, device_type, date) AS INTEGER) AS grouping_level,
    count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    count(DISTINCT user_id) AS users
FROM clean_events
GROUP BY CUBE (country_code, device_type, date)
