-- Per UTC day, the distribution of purchase values, in DuckDB SQL.
SELECT date, count(*) AS purchases, sum(purchase_value) AS total, min(purchase_value) AS min_value,
    max(purchase_value) AS max_value, avg(purchase_value) AS mean_value,
    quantile_cont(purchase_value, 0.5) AS p50, quantile_cont(purchase_value, 0.9) AS p90,
    count(*) FILTER (WHERE purchase_value = 0.0) AS zero_values
FROM clean_events WHERE event_type = 'purchase' GROUP BY date
