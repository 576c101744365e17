-- Cleaned events with files taken in landing order, in DuckDB SQL.
SELECT event_id, user_id, event_type, event_category, event_ts, date, hour, session_id, country_code, device_type, page, referrer, product_id, purchase_value, session_duration_minutes, session_duration_bucket, event_sequence_number, source_file
FROM cleaned_rows
