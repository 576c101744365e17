-- Per country, daily purchase revenue and its running total, in DuckDB SQL.
SELECT country_code, date, purchases, revenue,
    sum(revenue) OVER (PARTITION BY country_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM (SELECT country_code, date, count(*) AS purchases, sum(purchase_value) AS revenue
      FROM clean_events WHERE event_type = 'purchase' GROUP BY country_code, date)
