-- uses: clean_ratings, clean_movies
WITH last_lines AS (
    SELECT * FROM ratings QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY line_no DESC) = 1
),
in_range AS (SELECT * FROM last_lines WHERE rating BETWEEN 0.5 AND 5),
datasets AS (
    SELECT
        'ratings' AS dataset,
        (SELECT count(*) FROM ratings) AS original_count,
        (SELECT count(*) FROM clean_ratings) AS final_count,
        (SELECT count(*) FROM ratings) - (SELECT count(*) FROM last_lines) AS duplicates_removed,
        (SELECT count(*) FROM last_lines) - count(*) AS invalid_removed,
        3 * count(*) - count(user_id) - count(movie_id) - count(ts_epoch) AS missing_cells,
        count(*) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL AND ts_epoch > 1735689600) AS future_removed
    FROM in_range
    UNION ALL BY NAME
    SELECT
        'movies' AS dataset,
        (SELECT count(*) FROM movies) AS original_count,
        count(*) AS final_count,
        count(release_year) AS years_extracted,
        count(*) FILTER (genres <> '(no genres listed)') AS with_genres,
        avg(genre_count) AS avg_genres
    FROM clean_movies
),
with_overall AS (
    SELECT * FROM datasets
    UNION ALL BY NAME
    SELECT 'overall' AS dataset, sum(original_count)::BIGINT AS original_count, sum(final_count)::BIGINT AS final_count
    FROM datasets
)
SELECT
    dataset,
    original_count,
    final_count,
    final_count / nullif(original_count, 0) AS retention,
    coalesce(retention >= 0.8, false) AS passed,
    * EXCLUDE (dataset, original_count, final_count)
FROM with_overall
