-- Products clicked or bought in the same visit, in DuckDB SQL.
WITH b AS (
    SELECT DISTINCT user_id, session_id, product_id FROM clean_events
    WHERE event_type IN ('click', 'purchase') AND user_id IS NOT NULL AND session_id IS NOT NULL AND product_id IS NOT NULL
), total AS (
    SELECT count(*) AS n FROM (SELECT DISTINCT user_id, session_id FROM b)
), single AS (
    SELECT product_id, count(*) AS n FROM b GROUP BY product_id
), pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets_both
    FROM b x JOIN b y ON x.user_id = y.user_id AND x.session_id = y.session_id AND x.product_id < y.product_id
    GROUP BY 1, 2
)
SELECT product_a, product_b, baskets_both, p.n AS baskets_a, q.n AS baskets_b,
    CAST(baskets_both * total.n AS DOUBLE) / (p.n * q.n) AS lift
FROM pairs JOIN single p ON p.product_id = product_a JOIN single q ON q.product_id = product_b, total
