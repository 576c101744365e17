-- Page-to-page moves within sessions, in DuckDB SQL.
WITH e AS (
    SELECT session_id, page,
        lag(page) OVER (PARTITION BY session_id ORDER BY event_ts, event_id NULLS LAST) AS prev_page
    FROM clean_events WHERE session_id IS NOT NULL AND page IS NOT NULL
)
SELECT prev_page AS from_page, page AS to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions
FROM e WHERE prev_page IS NOT NULL GROUP BY 1, 2
