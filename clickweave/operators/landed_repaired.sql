-- The web feed, in which records with a time in a further layout are repaired and
-- arrive last, in DuckDB SQL.
WITH timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(event_timestamp, '\d{4}[-/]\d{2}[-/]\d{2} \d{2}:\d{2}:\d{2}')
            THEN coalesce(try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(event_timestamp, '%Y/%m/%d %H:%M:%S'))
        WHEN regexp_full_match(event_timestamp, '[0-9]{10}') THEN make_timestamp(TRY_CAST(event_timestamp AS BIGINT) * 1000000)
        END AS repaired
    FROM raw_events
)
SELECT * EXCLUDE (repaired) REPLACE (
        coalesce(strftime(repaired, '%Y-%m-%dT%H:%M:%SZ'), event_timestamp) AS event_timestamp,
        CASE WHEN repaired IS NULL THEN source_file ELSE 'repaired/' || source_file END AS source_file),
    CASE WHEN repaired IS NULL THEN 0 ELSE 1 END AS _a1, source_file AS _a2, line_no AS _a3
FROM timed
