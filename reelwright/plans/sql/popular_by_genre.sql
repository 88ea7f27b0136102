-- uses: movie_means, enrich_movies
WITH ranked AS (
    SELECT
        genre,
        movie_means.*,
        avg_rating * ln(1 + num_ratings) AS score,
        row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank,
        count(*) OVER (PARTITION BY genre) AS genre_size
    FROM movie_means JOIN (SELECT DISTINCT movie_id, unnest(genre_names) AS genre FROM enrich_movies) USING (movie_id)
    WHERE num_ratings >= 50
)
SELECT *, dense_rank() OVER (ORDER BY genre_size DESC, genre)::INTEGER AS genre_rank FROM ranked
