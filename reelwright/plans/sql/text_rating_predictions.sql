-- uses: split_random, text_neighbours
WITH train AS (SELECT * FROM split_random WHERE split = 'train'),
test AS (SELECT * FROM split_random WHERE split = 'test'),
from_neighbours AS (
    SELECT test.user_id, test.movie_id, sum(similarity * train.rating) / sum(similarity) AS weighted
    FROM test
    JOIN text_neighbours USING (movie_id)
    JOIN train ON train.user_id = test.user_id AND train.movie_id = neighbour_id
    GROUP BY ALL
),
means AS (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY user_id)
SELECT
    user_id,
    movie_id,
    rating,
    least(5, greatest(0.5, coalesce(weighted, user_mean, 3))) AS prediction,
    CASE WHEN weighted IS NOT NULL THEN 'neighbours' WHEN user_mean IS NOT NULL THEN 'user_mean'
        ELSE 'default' END AS basis
FROM test LEFT JOIN from_neighbours USING (user_id, movie_id) LEFT JOIN means USING (user_id)
