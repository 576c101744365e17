-- Per required key, the app-feed JSON objects holding it at top level, in
-- DuckDB SQL.
WITH objects AS (
    SELECT rtrim(line, E' \t\r\n') AS txt FROM event_lines
    WHERE json_valid(rtrim(line, E' \t\r\n')) AND json_type(rtrim(line, E' \t\r\n')) = 'OBJECT'
), counts AS (
SELECT 'event_id' AS key, count(*) FILTER (WHERE json_exists(txt, '$.event_id')) AS records_with_key FROM objects
UNION ALL
SELECT 'user_id' AS key, count(*) FILTER (WHERE json_exists(txt, '$.user_id')) AS records_with_key FROM objects
UNION ALL
SELECT 'event_type' AS key, count(*) FILTER (WHERE json_exists(txt, '$.event_type')) AS records_with_key FROM objects
UNION ALL
SELECT 'event_category' AS key, count(*) FILTER (WHERE json_exists(txt, '$.event_category')) AS records_with_key FROM objects
UNION ALL
SELECT 'event_timestamp' AS key, count(*) FILTER (WHERE json_exists(txt, '$.event_timestamp')) AS records_with_key FROM objects
UNION ALL
SELECT 'session_id' AS key, count(*) FILTER (WHERE json_exists(txt, '$.session_id')) AS records_with_key FROM objects
UNION ALL
SELECT 'country_code' AS key, count(*) FILTER (WHERE json_exists(txt, '$.country_code')) AS records_with_key FROM objects
UNION ALL
SELECT 'device_type' AS key, count(*) FILTER (WHERE json_exists(txt, '$.device_type')) AS records_with_key FROM objects
UNION ALL
SELECT 'is_bot' AS key, count(*) FILTER (WHERE json_exists(txt, '$.is_bot')) AS records_with_key FROM objects
UNION ALL
SELECT 'payload' AS key, count(*) FILTER (WHERE json_exists(txt, '$.payload')) AS records_with_key FROM objects
)
SELECT key, records_with_key > 0 AS present, records_with_key FROM counts
