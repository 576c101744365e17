-- Different users per day, week and month by country and device, in DuckDB SQL.
WITH seen AS (
    SELECT p.period, CAST(p.period_start AS DATE) AS period_start, country_code, device_type, user_id
    FROM clean_events, LATERAL (VALUES
        ('day', date), ('week', date_trunc('week', date)), ('month', date_trunc('month', date))) p(period, period_start)
    WHERE user_id IS NOT NULL
)
SELECT period, period_start, country_code, device_type, count(DISTINCT user_id) AS unique_users
FROM seen
GROUP BY GROUPING SETS (
    (period, period_start, country_code, device_type), (period, period_start, country_code),
    (period, period_start, device_type), (period, period_start))
