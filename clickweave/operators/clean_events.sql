-- The cleaned events' seventeen columns, in DuckDB SQL.
SELECT event_id, user_id, event_type, event_category, event_ts, date, hour, session_id, country_code, device_type, page, referrer, product_id, purchase_value, session_duration_minutes, session_duration_bucket, event_sequence_number
FROM cleaned_rows
