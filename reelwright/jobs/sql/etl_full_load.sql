-- uses: clean_ratings, clean_movies, genre_links
SELECT
    (SELECT count(DISTINCT user_id) FROM clean_ratings) AS n_users,
    (SELECT count(*) FROM clean_movies) AS n_movies,
    (SELECT count(DISTINCT genre) FROM genre_links) AS n_genres,
    (SELECT count(*) FROM genre_links) AS n_movie_genres,
    count(*) AS n_ratings,
    (SELECT count(*) FROM clean_ratings) - count(*) AS skipped_ratings,
    (SELECT count(*) FROM movie_tags) AS tags_read,
    round_even(sum(rating) / count(*) * 100, 0) / 100 AS average_rating,
    if(count(*) > 0, 'completed', 'failed') AS status
FROM clean_ratings SEMI JOIN clean_movies USING (movie_id)
