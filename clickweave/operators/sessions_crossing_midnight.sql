-- Sessions spanning two or more UTC dates, in DuckDB SQL.
SELECT session_id, CAST(session_start AS DATE) AS first_date, CAST(session_end AS DATE) AS last_date,
    date_count, event_count AS events, session_duration_minutes
FROM session_durations WHERE date_count >= 2
