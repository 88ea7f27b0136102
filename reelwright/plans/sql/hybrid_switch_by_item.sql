-- uses: score_quantiles, clean_ratings, content_vectors
WITH cold AS (
    SELECT movie_id FROM content_vectors WHERE kind <> 'number' GROUP BY movie_id HAVING count(*) >= 5
    EXCEPT
    SELECT movie_id FROM clean_ratings WHERE rated_at < TIMESTAMP '2024-01-01' GROUP BY movie_id HAVING count(*) >= 10
),
candidates AS (
    SELECT *, if(movie_id IN (FROM cold), 'content', 'collab') AS chosen_model
    FROM score_quantiles
    WHERE model_name IN ('collab', 'content')
    QUALIFY model_name = chosen_model OR count(DISTINCT model_name) OVER (PARTITION BY user_id) = 1
),
merged AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(quantile, 9) DESC, movie_id) AS place
    FROM candidates
)
SELECT user_id, movie_id, quantile AS score, place::INTEGER AS rank, chosen_model, model_name AS used_model
FROM merged
WHERE place <= 10
