-- uses: movie_means
SELECT
    *,
    avg_rating * ln(num_ratings) AS score,
    row_number() OVER (ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank
FROM movie_means
WHERE num_ratings >= 50
QUALIFY rank <= 10
