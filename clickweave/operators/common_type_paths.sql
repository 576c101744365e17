-- The 20 most common opening three-type sequences of user-days, in DuckDB SQL.
WITH d AS (
    SELECT user_id, date, list(event_type ORDER BY event_ts, event_id NULLS LAST) AS types
    FROM clean_events WHERE user_id IS NOT NULL GROUP BY user_id, date
), p AS (
    SELECT array_to_string(types[1:3], ' > ') AS path, count(*) AS user_days FROM d WHERE len(types) >= 3 GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY user_days DESC, path) AS INTEGER) AS rank, path, user_days
FROM p QUALIFY rank <= 20
