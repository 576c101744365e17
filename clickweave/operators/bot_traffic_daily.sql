-- Bot, unknown and human rows per UTC day after dedup, in DuckDB SQL.
SELECT CAST(event_ts AS DATE) AS date, count(*) AS rows,
    count(*) FILTER (WHERE is_bot) AS bot_rows, count(*) FILTER (WHERE is_bot IS NULL) AS unknown_rows,
    count(*) FILTER (WHERE NOT is_bot) AS human_rows,
    round_even(count(*) FILTER (WHERE is_bot) / count(*) * 1e6, 0) / 1e6 AS bot_share,
    count(DISTINCT user_id) FILTER (WHERE is_bot) AS bot_users
FROM tagged_events WHERE event_ts IS NOT NULL AND coalesce(failed_rule, '') <> 'duplicate_event_id'
GROUP BY 1
