-- User-days completing the ordered funnel: the signup that opened it, the
-- purchase that closed it, seconds and events between, in DuckDB SQL.
WITH e AS (
    SELECT date, user_id, event_ts, event_type,
        row_number() OVER (PARTITION BY date, user_id ORDER BY event_ts, event_id NULLS LAST) AS p
    FROM clean_events WHERE user_id IS NOT NULL
), s1 AS (
    SELECT date, user_id, min(p) AS p1 FROM e WHERE event_type = 'signup' GROUP BY date, user_id
), s2 AS (
    SELECT s1.date, s1.user_id, s1.p1, min(e.p) AS p2
    FROM s1 JOIN e ON e.date = s1.date AND e.user_id = s1.user_id AND e.event_type = 'page_view' AND e.p > s1.p1
    GROUP BY s1.date, s1.user_id, s1.p1
), s3 AS (
    SELECT s2.date, s2.user_id, s2.p1, min(e.p) AS p3
    FROM s2 JOIN e ON e.date = s2.date AND e.user_id = s2.user_id AND e.event_type = 'click' AND e.p > s2.p2
    GROUP BY s2.date, s2.user_id, s2.p1
), s4 AS (
    SELECT s3.date, s3.user_id, s3.p1, min(e.p) AS p4
    FROM s3 JOIN e ON e.date = s3.date AND e.user_id = s3.user_id AND e.event_type = 'purchase' AND e.p > s3.p3
    GROUP BY s3.date, s3.user_id, s3.p1
)
SELECT s4.date, s4.user_id, a.event_ts AS signup_ts, b.event_ts AS purchase_ts,
    (epoch_us(b.event_ts) - epoch_us(a.event_ts)) / 1e6 AS seconds,
    s4.p4 - s4.p1 - 1 AS steps_between
FROM s4
JOIN e a ON a.date = s4.date AND a.user_id = s4.user_id AND a.p = s4.p1
JOIN e b ON b.date = s4.date AND b.user_id = s4.user_id AND b.p = s4.p4
