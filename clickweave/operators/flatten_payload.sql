-- Page, referrer, product and purchase value of each raw event's payload, in DuckDB SQL.
WITH objects AS (
    SELECT source_file, line_no, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
    FROM raw_events
)
SELECT source_file, line_no,
    CASE WHEN json_type(obj, '$.page') = 'VARCHAR' THEN json_extract_string(obj, '$.page') END AS page,
    CASE WHEN json_type(obj, '$.referrer') = 'VARCHAR' THEN json_extract_string(obj, '$.referrer') END AS referrer,
    CASE WHEN json_type(obj, '$.product_id') = 'VARCHAR' THEN json_extract_string(obj, '$.product_id') END AS product_id,
    coalesce(
        CASE WHEN json_type(obj, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN TRY_CAST(json_extract_string(obj, '$.value') AS DOUBLE)
             WHEN json_type(obj, '$.value') = 'VARCHAR'
                  AND regexp_full_match(trim(json_extract_string(obj, '$.value')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(json_extract_string(obj, '$.value')) AS DOUBLE)
        END, 0.0) AS purchase_value
FROM objects
