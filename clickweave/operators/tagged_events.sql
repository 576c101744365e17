-- Every raw_events row with its parsed UTC event_ts and the first quality rule
-- it fails (null for survivors), in DuckDB SQL.  Used as an independent check.
WITH parts AS (
    SELECT r.*,
        regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') AS shape_ok,
        try_strptime(substr(event_timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S') AS base_ts,
        regexp_extract(event_timestamp, '\.(\d{1,6})', 1) AS frac,
        regexp_extract(event_timestamp, '(Z|[+-]\d{2}:\d{2})$', 1) AS zone
    FROM landed_events r
),
timed AS (
    SELECT * EXCLUDE (shape_ok, base_ts, frac, zone, off_min, zone_ok),
        CASE WHEN shape_ok AND zone_ok AND base_ts IS NOT NULL THEN
            base_ts
            + to_microseconds(CASE WHEN frac = '' THEN 0 ELSE TRY_CAST(rpad(frac, 6, '0') AS BIGINT) END)
            - to_minutes(off_min)
        END AS event_ts
    FROM (
        SELECT *,
            CASE WHEN zone = 'Z' OR zone = '' THEN 0
                 ELSE (CASE WHEN left(zone, 1) = '-' THEN -1 ELSE 1 END)
                      * (TRY_CAST(substr(zone, 2, 2) AS INT) * 60 + TRY_CAST(substr(zone, 5, 2) AS INT)) END AS off_min,
            zone = 'Z' OR (zone <> '' AND TRY_CAST(substr(zone, 2, 2) AS INT) <= 18
                           AND TRY_CAST(substr(zone, 5, 2) AS INT) <= 59
                           AND TRY_CAST(substr(zone, 2, 2) AS INT) * 60 + TRY_CAST(substr(zone, 5, 2) AS INT) <= 1080) AS zone_ok
        FROM parts
    )
)
SELECT * EXCLUDE (arrival, _a1, _a2, _a3),
    CASE WHEN event_ts IS NULL THEN 'malformed_timestamp'
         WHEN arrival > 1 THEN 'duplicate_event_id'
         WHEN coalesce(is_bot, false) THEN 'bot_traffic'
         WHEN NOT coalesce(event_type IN ('page_view', 'click', 'signup', 'purchase'), false) THEN 'invalid_event_type'
         WHEN device_type IS NULL THEN 'null_device_type_dropped'
         WHEN device_type NOT IN ('mobile', 'web', 'tablet') THEN 'invalid_device_type'
    END AS failed_rule
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, event_ts IS NULL ORDER BY _a1, _a2, _a3) AS arrival
    FROM timed
)
