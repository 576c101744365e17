-- Dated history of each user's country, in DuckDB SQL.
WITH e AS (
    SELECT user_id, country_code, event_ts, event_id,
        lag(country_code) OVER (PARTITION BY user_id ORDER BY event_ts, event_id NULLS LAST) AS before
    FROM clean_events WHERE user_id IS NOT NULL AND country_code <> 'UNKNOWN'
), numbered AS (
    SELECT *, sum(CASE WHEN before = country_code THEN 0 ELSE 1 END)
        OVER (PARTITION BY user_id ORDER BY event_ts, event_id NULLS LAST ROWS UNBOUNDED PRECEDING) AS version
    FROM e
), versions AS (
    SELECT user_id, version, min(country_code) AS country_code, min(event_ts) AS valid_from, count(*) AS events
    FROM numbered GROUP BY user_id, version
), dated AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to FROM versions
)
SELECT user_id, CAST(version AS BIGINT) AS version, country_code, valid_from, valid_to, valid_to IS NULL AS is_current, events
FROM dated
