-- uses: clean_ratings, metadata_neighbours
WITH candidates AS (
    SELECT user_id, neighbour_id AS movie_id, sum(similarity * rating / 5) AS score
    FROM clean_ratings JOIN metadata_neighbours USING (movie_id)
    WHERE rating >= 4
    GROUP BY user_id, neighbour_id
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank
FROM candidates ANTI JOIN clean_ratings USING (user_id, movie_id)
QUALIFY rank <= 10
