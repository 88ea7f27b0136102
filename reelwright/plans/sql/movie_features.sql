-- uses: movie_means, clean_movies
SELECT movie_id, num_ratings, avg_rating, title, release_year
FROM movie_means LEFT JOIN clean_movies USING (movie_id)
WHERE num_ratings >= 100
