-- uses: user_features
WITH members AS (
    SELECT CASE WHEN num_ratings > 50 THEN 'heavy' WHEN num_ratings > 10 THEN 'medium' ELSE 'light' END AS segment, *
    FROM user_features
    UNION ALL
    SELECT 'all', * FROM user_features
)
SELECT
    segment,
    count(*) AS n_users,
    count(*) / (SELECT count(*) FROM user_features) AS share,
    avg(avg_rating) AS mean_avg,
    min(avg_rating) AS min_avg,
    max(avg_rating) AS max_avg,
    avg(rating_std) AS mean_std,
    count(*) FILTER (num_ratings > 100) AS power_users,
    count(*) FILTER (round(rating_std, 9) > 1.5) AS erratic_users,
    count(*) FILTER (round(avg_rating, 9) > 4.5) AS generous_users,
    count(*) FILTER (round(avg_rating, 9) < 3) AS critical_users
FROM members
GROUP BY segment
