-- uses: clean_ratings, text_neighbours, popular_fallback
WITH candidates AS (
    SELECT user_id, neighbour_id AS movie_id, sum(similarity * rating / 5) AS score
    FROM clean_ratings JOIN text_neighbours USING (movie_id)
    WHERE rating >= 4 AND rank <= 20
    GROUP BY user_id, neighbour_id
),
personal AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank
    FROM candidates ANTI JOIN clean_ratings USING (user_id, movie_id)
    QUALIFY rank <= 10
)
SELECT *, 'content' AS source FROM personal
UNION ALL
SELECT user_id, movie_id, score, rank, 'popular'
FROM (SELECT user_id FROM clean_ratings EXCEPT SELECT user_id FROM personal), popular_fallback
