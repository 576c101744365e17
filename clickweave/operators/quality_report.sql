-- Rule counts over a view tagged_events, in DuckDB SQL.
SELECT
    count(*) AS input_rows,
    count(*) FILTER (WHERE failed_rule = 'malformed_timestamp') AS malformed_timestamp,
    count(*) FILTER (WHERE failed_rule = 'duplicate_event_id') AS duplicate_event_id,
    count(*) FILTER (WHERE failed_rule = 'bot_traffic') AS bot_traffic,
    count(*) FILTER (WHERE failed_rule = 'invalid_event_type') AS invalid_event_type,
    count(*) FILTER (WHERE failed_rule = 'invalid_device_type') AS invalid_device_type,
    count(*) FILTER (WHERE failed_rule = 'null_device_type_dropped') AS null_device_type_dropped,
    count(*) FILTER (WHERE failed_rule IS NULL AND country_code IS NULL) AS null_country_code_flagged,
    count(*) FILTER (WHERE failed_rule IS NULL) AS cleaned_rows
FROM tagged_events
