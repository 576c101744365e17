-- Nulls, empty strings, distinct values and lengths per event column, in DuckDB SQL.
WITH v AS (
    SELECT 'event_id' AS column_name, event_id AS value FROM raw_events
    UNION ALL
    SELECT 'user_id' AS column_name, user_id AS value FROM raw_events
    UNION ALL
    SELECT 'event_type' AS column_name, event_type AS value FROM raw_events
    UNION ALL
    SELECT 'event_category' AS column_name, event_category AS value FROM raw_events
    UNION ALL
    SELECT 'event_timestamp' AS column_name, event_timestamp AS value FROM raw_events
    UNION ALL
    SELECT 'session_id' AS column_name, session_id AS value FROM raw_events
    UNION ALL
    SELECT 'country_code' AS column_name, country_code AS value FROM raw_events
    UNION ALL
    SELECT 'device_type' AS column_name, device_type AS value FROM raw_events
    UNION ALL
    SELECT 'is_bot' AS column_name, CAST(is_bot AS VARCHAR) AS value FROM raw_events
    UNION ALL
    SELECT 'payload' AS column_name, payload AS value FROM raw_events
)
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS null_count,
    count(*) FILTER (WHERE value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
    CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length
FROM v GROUP BY column_name
