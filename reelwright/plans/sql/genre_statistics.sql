-- uses: clean_ratings, clean_movies, genre_links
SELECT
    genre,
    count(DISTINCT movie_id) AS n_movies,
    count(DISTINCT movie_id) FILTER (n_genres = 1) AS sole_movies,
    n_movies / (SELECT count(*) FROM clean_movies) AS movie_share,
    row_number() OVER (ORDER BY n_movies DESC, genre)::INTEGER AS rank,
    count(rating) AS n_ratings,
    avg(rating) AS avg_rating
FROM genre_links LEFT JOIN clean_ratings USING (movie_id)
GROUP BY genre
