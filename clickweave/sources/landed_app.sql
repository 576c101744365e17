-- Typed app-feed records (lines that are one JSON object; a value of the
-- wrong JSON type is null) in arrival order (file, then line), in DuckDB SQL.
WITH objects AS (
    SELECT source_file, line_no, rtrim(line, E' \t\r\n') AS txt FROM event_lines
    WHERE json_valid(rtrim(line, E' \t\r\n')) AND json_type(rtrim(line, E' \t\r\n')) = 'OBJECT'
)
SELECT
    CASE WHEN json_type(txt, '$.event_id') = 'VARCHAR' THEN json_extract_string(txt, '$.event_id') END AS event_id,
    CASE WHEN json_type(txt, '$.user_id') = 'VARCHAR' THEN json_extract_string(txt, '$.user_id') END AS user_id,
    CASE WHEN json_type(txt, '$.event_type') = 'VARCHAR' THEN json_extract_string(txt, '$.event_type') END AS event_type,
    CASE WHEN json_type(txt, '$.event_category') = 'VARCHAR' THEN json_extract_string(txt, '$.event_category') END AS event_category,
    CASE WHEN json_type(txt, '$.event_timestamp') = 'VARCHAR' THEN json_extract_string(txt, '$.event_timestamp') END AS event_timestamp,
    CASE WHEN json_type(txt, '$.session_id') = 'VARCHAR' THEN json_extract_string(txt, '$.session_id') END AS session_id,
    CASE WHEN json_type(txt, '$.country_code') = 'VARCHAR' THEN json_extract_string(txt, '$.country_code') END AS country_code,
    CASE WHEN json_type(txt, '$.device_type') = 'VARCHAR' THEN json_extract_string(txt, '$.device_type') END AS device_type,
    CASE WHEN json_type(txt, '$.is_bot') = 'BOOLEAN' THEN CAST(json_extract(txt, '$.is_bot') AS BOOLEAN) END AS is_bot,
    CASE WHEN json_type(txt, '$.payload') = 'VARCHAR' THEN json_extract_string(txt, '$.payload')
         WHEN json_type(txt, '$.payload') IS NULL OR json_type(txt, '$.payload') = 'NULL' THEN NULL
         ELSE CAST(json_extract(txt, '$.payload') AS VARCHAR) END AS payload,
    source_file, line_no,
    0 AS _a1, source_file AS _a2, line_no AS _a3
FROM objects
