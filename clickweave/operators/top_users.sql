-- The 100 users with the most cleaned events, in DuckDB SQL.
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events, active_days
FROM (SELECT user_id, count(*) AS events, count(DISTINCT date) AS active_days
      FROM clean_events WHERE user_id IS NOT NULL GROUP BY user_id)
QUALIFY rank <= 100
