-- Per product: clicks, purchases, buyers, revenue, purchases per click, in DuckDB SQL.
SELECT product_id,
    count(*) FILTER (WHERE event_type = 'click') AS clicks,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
    coalesce(sum(purchase_value) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue,
    CASE WHEN count(*) FILTER (WHERE event_type = 'click') = 0 THEN NULL
         ELSE round_even(count(*) FILTER (WHERE event_type = 'purchase') / count(*) FILTER (WHERE event_type = 'click') * 1e6, 0) / 1e6
    END AS purchases_per_click
FROM clean_events WHERE product_id IS NOT NULL GROUP BY product_id
