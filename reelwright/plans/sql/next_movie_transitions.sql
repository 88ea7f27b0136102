-- uses: user_sequences, sequence_samples
WITH transitions AS (
    SELECT
        history[10] AS last_movie_id,
        target_id AS movie_id,
        count(*) / sum(count(*)) OVER (PARTITION BY last_movie_id) AS probability
    FROM sequence_samples
    GROUP BY last_movie_id, target_id
)
SELECT
    user_id,
    movie_id,
    last_movie_id,
    probability,
    row_number() OVER (PARTITION BY user_id ORDER BY probability DESC, movie_id)::INTEGER AS rank
FROM user_sequences JOIN transitions ON last_movie_id = movie_ids[-1]
WHERE NOT list_contains(movie_ids, movie_id)
QUALIFY rank <= 10
