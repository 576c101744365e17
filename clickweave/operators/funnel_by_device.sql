-- Daily funnel counts by the device of each user-day's first event, in DuckDB SQL.
WITH f AS (
    SELECT date, user_id, device_type FROM clean_events WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, user_id ORDER BY event_ts, event_id NULLS LAST) = 1
)
SELECT p.date, f.device_type, count(*) AS user_days,
    count(*) FILTER (WHERE stage >= 1) AS stage1, count(*) FILTER (WHERE stage >= 2) AS stage2,
    count(*) FILTER (WHERE stage >= 3) AS stage3, count(*) FILTER (WHERE stage >= 4) AS stage4,
    CASE WHEN count(*) FILTER (WHERE stage >= 1) = 0 THEN 0.0
         ELSE round_even(count(*) FILTER (WHERE stage >= 4) / count(*) FILTER (WHERE stage >= 1) * 1e6, 0) / 1e6 END
        AS signup_to_purchase_rate
FROM funnel_user_progress p JOIN f USING (date, user_id)
GROUP BY p.date, f.device_type
