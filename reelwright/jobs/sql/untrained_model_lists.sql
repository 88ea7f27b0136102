-- uses: split_random, text_neighbours, metadata_neighbours
WITH train AS (SELECT * FROM split_random WHERE split = 'train'),
asked AS (SELECT DISTINCT user_id FROM split_random WHERE split = 'test'),
offers AS (
    SELECT 'text' AS model_name, * FROM text_neighbours WHERE rank <= 20
    UNION ALL
    SELECT 'metadata', * FROM metadata_neighbours
),
candidates AS (
    SELECT model_name, user_id, neighbour_id AS movie_id, sum(similarity * rating / 5) AS score
    FROM train JOIN asked USING (user_id) JOIN offers USING (movie_id)
    WHERE rating >= 4
    GROUP BY model_name, user_id, neighbour_id
),
unseen AS (SELECT * FROM candidates ANTI JOIN train USING (user_id, movie_id)),
fallback AS (
    SELECT movie_id, round_even(sum(rating) / count(*) * 100, 0) / 100 * ln(count(*)) AS score
    FROM train
    GROUP BY movie_id
    HAVING count(*) >= 50
    ORDER BY round(score, 9) DESC, movie_id
    LIMIT 10
),
chart AS (SELECT movie_id, sum(rating) AS score FROM train GROUP BY movie_id ORDER BY score DESC, movie_id LIMIT 10),
scored AS (
    SELECT * FROM unseen
    UNION ALL
    SELECT 'text', * FROM (FROM asked EXCEPT SELECT user_id FROM unseen WHERE model_name = 'text'), fallback
    UNION ALL
    SELECT 'popularity', * FROM asked, chart
)
SELECT *, row_number() OVER (PARTITION BY model_name, user_id ORDER BY round(score, 9) DESC, movie_id) AS rank
FROM scored
QUALIFY rank <= 10
