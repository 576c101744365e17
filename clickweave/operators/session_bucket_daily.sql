-- Sessions by start date and duration class, in DuckDB SQL.
SELECT CAST(session_start AS DATE) AS date, session_duration_bucket,
    count(*) AS sessions, sum(event_count) AS events, avg(session_duration_minutes) AS avg_minutes
FROM session_durations
GROUP BY 1, 2
