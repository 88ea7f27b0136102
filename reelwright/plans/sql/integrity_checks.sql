-- uses: clean_movies
WITH rating_counts AS (
    SELECT
        count(*) AS n_rows,
        count(*) - count(line_no) AS missing_line_no,
        count(*) - count(user_id) AS missing_user_id,
        count(*) - count(movie_id) AS missing_movie_id,
        count(*) FILTER (rating IS NULL OR isnan(rating)) AS missing_rating,
        count(*) - count(ts_epoch) AS missing_ts_epoch,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings)) AS duplicate_key,
        count(*) FILTER (NOT isnan(rating) AND (rating < 0.5 OR rating > 5)) AS rating_range,
        (SELECT count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)) AS orphan_movie
    FROM ratings
),
movie_counts AS (
    SELECT
        count(*) AS n_rows,
        count(*) - count(movie_id) AS missing_movie_id,
        count(*) - count(title) AS missing_title,
        count(*) - count(genres) AS missing_genres,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM movies)) AS duplicate_key,
        (SELECT count(*) FROM clean_movies WHERE release_year < 1888) AS year_old,
        (SELECT count(*) FROM clean_movies WHERE release_year > 2027) AS year_future,
        (SELECT count(*) FROM movies ANTI JOIN ratings USING (movie_id)) AS unrated
    FROM movies
),
checks AS (
    SELECT 'ratings' AS table_name, *
    FROM (UNPIVOT rating_counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME check_name VALUE n_bad)
    UNION ALL
    SELECT 'movies', * FROM (UNPIVOT movie_counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME check_name VALUE n_bad)
)
SELECT table_name, check_name, n_bad, n_rows, 100 * n_bad / nullif(n_rows, 0) AS percent_bad FROM checks
