-- uses: later_ratings
WITH estimates AS (
    SELECT DISTINCT model_name, user_id, movie_id, estimate, weight::DOUBLE AS weight
    FROM model_scores
    JOIN (VALUES ('collab', 0.5), ('content', 0.2), ('neural', 0.3)) AS weights(model_name, weight) USING (model_name)
    WHERE isfinite(estimate)
)
SELECT
    user_id,
    movie_id,
    rating,
    coalesce(sum(weight * estimate) / sum(weight), 3) AS prediction,
    count(estimate)::INTEGER AS n_models
FROM later_ratings LEFT JOIN estimates USING (user_id, movie_id)
WHERE user_id IN (SELECT user_id FROM model_scores)
GROUP BY ALL
