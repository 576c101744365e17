-- Parsed event time per raw row, in DuckDB SQL.
SELECT source_file, line_no, event_timestamp, event_ts, event_ts IS NOT NULL AS valid
FROM tagged_events
