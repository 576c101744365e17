-- Rows whose time cannot be parsed, in DuckDB SQL.
SELECT event_id, user_id, event_type, event_category, event_timestamp, session_id, country_code,
       device_type, is_bot, payload, source_file, line_no, event_ts, 'malformed_timestamp' AS bad_record_reason
FROM tagged_events
WHERE failed_rule = 'malformed_timestamp'
