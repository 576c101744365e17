-- New and returning users per UTC day, in DuckDB SQL.
WITH ud AS (SELECT DISTINCT user_id, date FROM clean_events WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(date) AS first_date FROM ud GROUP BY user_id)
SELECT date, count(*) FILTER (WHERE date = first_date) AS new_users,
    count(*) FILTER (WHERE date > first_date) AS returning_users
FROM ud JOIN f USING (user_id) GROUP BY date
