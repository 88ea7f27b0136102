-- uses: movie_features, clean_movies
WITH candidates AS (SELECT * FROM movie_features SEMI JOIN clean_movies USING (movie_id)),
charts AS (
    SELECT 'best_rated' AS chart, row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS rank, * FROM candidates
    UNION ALL
    SELECT 'most_rated', row_number() OVER (ORDER BY num_ratings DESC, movie_id), * FROM candidates
)
SELECT chart, rank::INTEGER AS rank, movie_id, title, avg_rating, num_ratings FROM charts WHERE rank <= 10
