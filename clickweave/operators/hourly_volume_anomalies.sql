-- Grid hours far above the same hour on up to 7 previous days, in DuckDB SQL.
WITH b AS (
    SELECT event_type, hour_start, event_count,
        list_filter([lag(event_count, 24) OVER w, lag(event_count, 48) OVER w, lag(event_count, 72) OVER w, lag(event_count, 96) OVER w, lag(event_count, 120) OVER w, lag(event_count, 144) OVER w, lag(event_count, 168) OVER w], lambda x: x IS NOT NULL) AS base
    FROM hourly_volume_moving_sum
    WINDOW w AS (PARTITION BY event_type ORDER BY hour_start)
), s AS (
    SELECT *, list_avg(base) AS baseline_mean, list_aggregate(base, 'stddev_pop') AS baseline_std
    FROM b WHERE len(base) >= 3
)
SELECT event_type, hour_start, event_count, baseline_mean, baseline_std,
    event_count > baseline_mean + 3 * baseline_std AND event_count > baseline_mean AS is_anomaly
FROM s
