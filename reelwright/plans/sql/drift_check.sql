-- uses: ranked_lists, later_ratings
WITH relevant AS (
    SELECT user_id, rated_at >= TIMESTAMP '2024-07-01' AS is_recent, list(movie_id) AS wanted
    FROM later_ratings
    WHERE rating >= 4
    GROUP BY ALL
),
lists AS (SELECT model_name, user_id, list(movie_id) AS listed FROM ranked_lists WHERE rank <= 10 GROUP BY ALL),
per_user AS (
    SELECT model_name, is_recent, 2 * len(list_intersect(listed, wanted)) / (len(listed) + len(wanted)) AS f1
    FROM lists LEFT JOIN relevant USING (user_id)
)
SELECT
    model_name,
    coalesce(avg(f1) FILTER (NOT is_recent), 0) AS baseline_f1,
    coalesce(avg(f1) FILTER (is_recent), 0) AS recent_f1,
    (baseline_f1 - recent_f1) / nullif(baseline_f1, 0) AS relative_drop,
    coalesce(round(relative_drop, 9) > 0.02, false) AS drift
FROM per_user
GROUP BY model_name
