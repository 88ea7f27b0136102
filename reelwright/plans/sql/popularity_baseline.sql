-- uses: clean_ratings
WITH chart AS (
    SELECT movie_id, row_number() OVER (ORDER BY sum(rating) DESC, movie_id)::INTEGER AS rank
    FROM clean_ratings
    GROUP BY movie_id
    QUALIFY rank <= 10
)
SELECT user_id, movie_id, 1::DOUBLE AS score, rank FROM (SELECT DISTINCT user_id FROM clean_ratings), chart
