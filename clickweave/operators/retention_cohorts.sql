-- Day-N retention by first active date, in DuckDB SQL.
WITH ud AS (SELECT DISTINCT user_id, date FROM clean_events WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(date) AS cohort_date FROM ud GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM f GROUP BY cohort_date),
grid AS (
    SELECT cohort_date, cohort_size, CAST(unnest(range(0, (SELECT max(date) FROM ud) - cohort_date + 1)) AS INTEGER) AS day_offset
    FROM sizes
),
act AS (
    SELECT f.cohort_date, CAST(ud.date - f.cohort_date AS INTEGER) AS day_offset, count(*) AS retained_users
    FROM ud JOIN f USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort_date, g.day_offset, g.cohort_size, coalesce(a.retained_users, 0) AS retained_users,
    round_even(coalesce(a.retained_users, 0) / g.cohort_size * 1e6, 0) / 1e6 AS retention_rate
FROM grid g LEFT JOIN act a USING (cohort_date, day_offset)
