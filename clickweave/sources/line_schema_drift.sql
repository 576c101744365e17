-- Per landing date of the app feed, top-level key and JSON type: the JSON
-- object lines holding that key with that type, in DuckDB SQL.
WITH objects AS (
    SELECT source_file, rtrim(line, E' \t\r\n') AS txt FROM event_lines
    WHERE json_valid(rtrim(line, E' \t\r\n')) AND json_type(rtrim(line, E' \t\r\n')) = 'OBJECT'
), entries AS (
    SELECT source_file, txt, unnest(json_keys(txt)) AS key_name FROM objects
)
SELECT CAST(regexp_extract(source_file, 'date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
    key_name,
    CASE json_type(txt, '$."' || replace(key_name, '"', '\"') || '"')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
    count(*) AS lines
FROM entries
GROUP BY 1, 2, 3
