-- uses: clean_ratings, clean_movies
WITH periods AS (
    SELECT 'year' AS grain, release_year AS period_start, movie_id FROM clean_movies
    UNION ALL
    SELECT 'decade', release_year // 10 * 10, movie_id FROM clean_movies
)
SELECT
    grain,
    period_start,
    count(DISTINCT movie_id) AS n_movies,
    count(rating) AS n_ratings,
    avg(rating) AS avg_rating,
    row_number() OVER (PARTITION BY grain ORDER BY n_movies DESC, period_start) = 1 AS is_peak
FROM periods LEFT JOIN clean_ratings USING (movie_id)
WHERE period_start IS NOT NULL
GROUP BY grain, period_start
