-- uses: split_random, split_temporal, split_leave_one_out
WITH splits AS (
    SELECT 'random' AS method, user_id, movie_id, split FROM split_random
    UNION ALL
    SELECT 'temporal', user_id, movie_id, split FROM split_temporal
    UNION ALL
    SELECT 'user_based', user_id, movie_id, split FROM split_leave_one_out
),
marked AS (
    SELECT
        *,
        split = 'test' AS is_test,
        bool_or(split = 'train') OVER (PARTITION BY method, user_id) AS user_trained,
        bool_or(split = 'train') OVER (PARTITION BY method, movie_id) AS movie_trained
    FROM splits
)
SELECT
    method,
    count(*) FILTER (NOT is_test) AS n_train,
    count(*) FILTER (is_test) AS n_test,
    n_test / nullif(n_train + n_test, 0) AS test_share,
    count(DISTINCT user_id) FILTER (is_test) AS test_users,
    count(DISTINCT movie_id) FILTER (is_test) AS test_movies,
    100 * count(DISTINCT user_id) FILTER (is_test AND user_trained) / nullif(test_users, 0) AS user_overlap,
    100 * count(DISTINCT movie_id) FILTER (is_test AND movie_trained) / nullif(test_movies, 0) AS movie_overlap
FROM (VALUES ('random'), ('temporal'), ('user_based')) AS methods(method) LEFT JOIN marked USING (method)
GROUP BY method
