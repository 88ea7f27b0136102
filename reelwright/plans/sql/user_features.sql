-- uses: clean_ratings
SELECT
    user_id,
    count(*) AS num_ratings,
    avg(rating) AS avg_rating,
    coalesce(stddev_samp(rating), 0) AS rating_std,
    count(DISTINCT movie_id) AS unique_movies
FROM clean_ratings
GROUP BY user_id
