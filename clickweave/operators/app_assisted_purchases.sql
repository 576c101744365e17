-- Web purchases that follow an app visit of the same user within seven days, in DuckDB SQL.
WITH purchases AS (
    SELECT date, purchase_value, EXISTS (
            SELECT 1 FROM app_events a
            WHERE a.user_id = w.user_id AND a.event_ts BETWEEN w.event_ts - INTERVAL 168 HOURS AND w.event_ts) AS assisted
    FROM clean_events w
    WHERE event_type = 'purchase' AND user_id NOT IN ('', 'anonymous')
)
SELECT date, count(*) AS purchases, count(*) FILTER (assisted) AS assisted_purchases,
    sum(purchase_value) AS revenue, coalesce(sum(purchase_value) FILTER (assisted), 0.0) AS assisted_revenue
FROM purchases GROUP BY date
