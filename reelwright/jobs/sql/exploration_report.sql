-- uses: clean_ratings, clean_movies, user_features, movie_means, genre_links
WITH named_genres AS (SELECT genre FROM genre_links WHERE genre <> '')
SELECT
    count(*) AS total_ratings,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT movie_id) AS unique_movies,
    1 - total_ratings / nullif(unique_users * unique_movies, 0) AS sparsity,
    avg(rating) AS avg_rating,
    stddev_samp(rating) AS rating_std,
    min(rating) AS min_rating,
    max(rating) AS max_rating,
    min(rated_at) AS first_rated_at,
    max(rated_at) AS last_rated_at,
    date_sub('day', first_rated_at, last_rated_at) AS span_days,
    (SELECT count(*) FROM user_features WHERE num_ratings <= 10) AS light_users,
    (SELECT count(*) FROM user_features WHERE num_ratings BETWEEN 11 AND 50) AS medium_users,
    (SELECT count(*) FROM user_features WHERE num_ratings > 50) AS heavy_users,
    (SELECT count(*) FROM user_features WHERE num_ratings = 1) AS single_rating_users,
    (SELECT count(*) FROM movie_means WHERE num_ratings = 1) AS single_rating_movies,
    (SELECT count(*) FROM clean_movies) AS catalog_movies,
    unique_movies / (SELECT nullif(count(*), 0) FROM clean_movies) AS coverage_rate,
    (SELECT count(DISTINCT genre) FROM named_genres) AS total_genres,
    (SELECT genre FROM named_genres GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1) AS top_genre,
    (SELECT count(*) FROM named_genres) / (SELECT nullif(count(*), 0) FROM clean_movies) AS avg_genres
FROM clean_ratings
