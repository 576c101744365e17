-- Each user's first cleaned event, in DuckDB SQL.
SELECT user_id, event_id AS first_event_id, event_ts AS first_ts, date AS first_date,
    referrer, page, country_code, device_type, event_type
FROM clean_events WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id NULLS LAST) = 1
