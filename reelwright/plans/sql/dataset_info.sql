WITH parts AS (SELECT unnest(string_split(genres, '|')) AS part FROM movies)
SELECT
    count(*) AS total_ratings,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT movie_id) AS unique_movies_rated,
    min(rating) FILTER (NOT isnan(rating)) AS min_rating,
    max(rating) FILTER (NOT isnan(rating)) AS max_rating,
    round_even(avg(rating) FILTER (NOT isnan(rating)) * 100, 0) / 100 AS avg_rating,
    (SELECT count(*) FROM movies) AS total_movies,
    (
        SELECT count(DISTINCT nullif(regexp_replace(part, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), ''))
        FROM parts
    ) AS unique_genres,
    (SELECT count(*) FROM movie_tags) AS total_tags,
    (SELECT count(DISTINCT tag_text) FROM movie_tags) AS unique_tags
FROM ratings
