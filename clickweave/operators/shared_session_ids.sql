-- Session ids used by two or more users, in DuckDB SQL.
SELECT session_id, count(DISTINCT user_id) AS user_count,
    list_sort(list(DISTINCT user_id)) AS users, count(*) AS events
FROM clean_events
WHERE session_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY session_id
HAVING count(DISTINCT user_id) >= 2
