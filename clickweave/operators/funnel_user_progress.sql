-- Ordered funnel walk per user and UTC day, in DuckDB SQL: a fold over the
-- user-day's event types in (event_ts, event_id) order.
WITH walks AS (
    SELECT date, user_id,
        list_reduce(
            list(event_type ORDER BY event_ts, event_id NULLS LAST),
            lambda acc, t: CASE WHEN acc < 4 AND t = ['signup', 'page_view', 'click', 'purchase'][acc + 1]
                             THEN acc + 1 ELSE acc END,
            0
        ) AS stage
    FROM clean_events
    WHERE user_id IS NOT NULL
    GROUP BY date, user_id
)
SELECT date, user_id, CAST(stage AS INTEGER) AS stage,
    stage >= 1 AS reached_signup, stage >= 2 AS reached_page_view,
    stage >= 3 AS reached_click, stage >= 4 AS reached_purchase
FROM walks
