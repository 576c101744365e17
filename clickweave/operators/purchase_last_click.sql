-- Each purchase with the same user's latest earlier click on the product, in DuckDB SQL.
WITH p AS (
    SELECT event_id, user_id, product_id, event_ts, session_id FROM clean_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
), c AS (
    SELECT event_id, user_id, product_id, event_ts, session_id FROM clean_events
    WHERE event_type = 'click' AND user_id IS NOT NULL AND product_id IS NOT NULL
), m AS (
    SELECT p.event_id AS purchase_event_id, p.user_id, p.product_id, p.event_ts AS purchase_ts,
        c.event_id AS click_event_id, c.event_ts AS click_ts, p.session_id AS ps, c.session_id AS cs,
        row_number() OVER (PARTITION BY p.user_id, p.product_id, p.event_ts, p.event_id
                           ORDER BY c.event_ts DESC NULLS LAST, c.event_id DESC NULLS LAST) AS k
    FROM p LEFT JOIN c ON c.user_id = p.user_id AND c.product_id = p.product_id AND c.event_ts <= p.event_ts
)
SELECT purchase_event_id, user_id, product_id, purchase_ts, click_event_id,
    (epoch_us(purchase_ts) - epoch_us(click_ts)) / 1e6 AS seconds_since_click,
    CASE WHEN click_ts IS NULL THEN NULL ELSE coalesce(ps = cs, false) END AS same_session
FROM m WHERE k = 1
