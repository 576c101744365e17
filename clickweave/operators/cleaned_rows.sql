-- Cleaned events over a view tagged_events, in DuckDB SQL: fills, payload
-- fields, UTC date and hour, session minutes and class, and per-user-day
-- sequence numbers, with each row's landing file.  Used as an independent check.
WITH survivors AS (
    SELECT * FROM tagged_events WHERE failed_rule IS NULL
),
flat AS (
    SELECT *,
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
    FROM (
        SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
        FROM survivors
    )
),
sessions AS (
    SELECT session_id,
        round_even((epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 60000000.0 * 100, 0) / 100 AS minutes
    FROM flat WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT
    f.event_id, f.user_id, f.event_type,
    coalesce(f.event_category, 'unknown') AS event_category,
    f.event_ts,
    CAST(f.event_ts AS DATE) AS date,
    CAST(hour(f.event_ts) AS SMALLINT) AS hour,
    f.session_id,
    coalesce(f.country_code, 'UNKNOWN') AS country_code,
    f.device_type, f.page, f.referrer, f.product_id, f.purchase_value,
    s.minutes AS session_duration_minutes,
    CASE WHEN s.minutes <= 5 THEN 'short' WHEN s.minutes <= 30 THEN 'medium' WHEN s.minutes IS NOT NULL THEN 'long' END
        AS session_duration_bucket,
    CASE WHEN f.user_id IS NOT NULL THEN
        row_number() OVER (PARTITION BY f.user_id, CAST(f.event_ts AS DATE) ORDER BY f.event_ts, f.event_id NULLS LAST)
    END AS event_sequence_number,
    f.source_file
FROM flat f LEFT JOIN sessions s ON f.session_id = s.session_id
