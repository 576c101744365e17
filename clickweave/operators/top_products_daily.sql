-- Per UTC day, the ten products with the highest purchase revenue, in DuckDB SQL.
SELECT date, CAST(rank AS INTEGER) AS rank, product_id, revenue, purchases FROM (
    SELECT date, product_id, sum(purchase_value) AS revenue, count(*) AS purchases,
        row_number() OVER (PARTITION BY date ORDER BY sum(purchase_value) DESC, product_id) AS rank
    FROM clean_events WHERE event_type = 'purchase' AND product_id IS NOT NULL
    GROUP BY date, product_id
) WHERE rank <= 10
