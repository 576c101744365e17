-- Distinct users on each date and in the trailing 7 and 28 days, in DuckDB SQL.
WITH ud AS (SELECT DISTINCT user_id, date FROM clean_events WHERE user_id IS NOT NULL),
grid AS (SELECT CAST(unnest(range((SELECT min(date) FROM ud), (SELECT max(date) FROM ud) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date)
SELECT g.date,
    count(DISTINCT u.user_id) FILTER (WHERE u.date = g.date) AS dau,
    count(DISTINCT u.user_id) FILTER (WHERE u.date > g.date - 7) AS wau,
    count(DISTINCT u.user_id) AS mau28
FROM grid g LEFT JOIN ud u ON u.date <= g.date AND u.date > g.date - 28
GROUP BY g.date
