-- App-feed lines that are not exactly one JSON object, with the reason, in
-- DuckDB SQL.
WITH t AS (
    SELECT source_file, line_no, line, rtrim(line, E' \t\r\n') AS txt FROM event_lines
)
SELECT source_file, line_no, line,
    CASE WHEN txt = '' THEN 'empty'
         WHEN NOT json_valid(txt) THEN 'syntax'
         ELSE 'not_object' END AS reason
FROM t
WHERE txt = '' OR NOT json_valid(txt) OR json_type(txt) <> 'OBJECT'
