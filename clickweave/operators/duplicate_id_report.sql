-- Event ids delivered more than once, in DuckDB SQL.
SELECT event_id, count(*) AS copies,
    count(DISTINCT (event_id, user_id, event_type, event_category, event_timestamp, session_id, country_code,
                    device_type, is_bot, payload)) AS distinct_versions,
    count(DISTINCT (event_id, user_id, event_type, event_category, event_timestamp, session_id, country_code,
                    device_type, is_bot, payload)) > 1 AS conflicting,
    arg_min(source_file, (source_file, line_no)) AS first_file,
    arg_max(source_file, (source_file, line_no)) AS last_file
FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
