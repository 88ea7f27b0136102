-- uses: ranked_lists
WITH offers AS (
    SELECT *, round(stddev_pop(score) FILTER (rank <= 5) OVER (PARTITION BY user_id, model_name), 9) AS confidence
    FROM ranked_lists
    WHERE rank <= 10 AND model_name IN ('collab', 'content', 'neural')
)
SELECT user_id, movie_id, score, rank, model_name AS used_model, confidence
FROM offers
QUALIFY dense_rank() OVER (PARTITION BY user_id ORDER BY confidence DESC, model_name) = 1
