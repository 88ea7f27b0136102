-- uses: score_quantiles
WITH sums AS (
    SELECT user_id, movie_id, sum(quantile / 3) AS score, count(*)::INTEGER AS n_models
    FROM score_quantiles
    WHERE rank <= 20 AND model_name IN ('collab', 'content', 'neural')
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank
FROM sums
QUALIFY rank <= 10
