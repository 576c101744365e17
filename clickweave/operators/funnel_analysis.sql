-- Daily funnel stage counts and rates, in DuckDB SQL.
WITH c AS (
    SELECT date,
        count(*) FILTER (WHERE stage >= 1) AS s1,
        count(*) FILTER (WHERE stage >= 2) AS s2,
        count(*) FILTER (WHERE stage >= 3) AS s3,
        count(*) FILTER (WHERE stage >= 4) AS s4
    FROM funnel_user_progress
    GROUP BY date
)
SELECT date,
    s1 AS signup_users, s2 AS page_view_after_signup_users,
    s3 AS click_after_page_view_users, s4 AS purchase_after_click_users,
    CASE WHEN s1 = 0 THEN 0.0 ELSE round_even(s2 / s1 * 1e6, 0) / 1e6 END AS signup_to_page_view_rate,
    CASE WHEN s2 = 0 THEN 0.0 ELSE round_even(s3 / s2 * 1e6, 0) / 1e6 END AS page_view_to_click_rate,
    CASE WHEN s3 = 0 THEN 0.0 ELSE round_even(s4 / s3 * 1e6, 0) / 1e6 END AS click_to_purchase_rate,
    CASE WHEN s1 = 0 THEN 0.0 ELSE round_even(s4 / s1 * 1e6, 0) / 1e6 END AS signup_to_purchase_rate
FROM c
