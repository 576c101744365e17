-- Valid-time rows by landing date and lateness in days, in DuckDB SQL.
SELECT CAST(regexp_extract(source_file, 'date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
    CAST(CAST(regexp_extract(source_file, 'date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) - CAST(event_ts AS DATE) AS INTEGER) AS lateness_days,
    count(*) AS rows, count(DISTINCT event_id) AS distinct_events
FROM tagged_events WHERE event_ts IS NOT NULL GROUP BY 1, 2
