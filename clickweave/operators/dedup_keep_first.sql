-- First arrival of each event id among valid-time rows, in DuckDB SQL.
SELECT event_id, user_id, event_type, event_category, event_timestamp, session_id, country_code,
       device_type, is_bot, payload, source_file, line_no
FROM tagged_events
WHERE event_ts IS NOT NULL AND coalesce(failed_rule, '') <> 'duplicate_event_id'
