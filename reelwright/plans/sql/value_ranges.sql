-- uses: clean_movies
WITH whole_numbers AS (
    SELECT 'ratings' AS table_name, name, value FROM (UNPIVOT ratings ON user_id, movie_id, ts_epoch)
    UNION ALL
    SELECT 'movies', name, value FROM (UNPIVOT clean_movies ON movie_id, release_year)
),
wanted(table_name, name) AS (
    VALUES
        ('ratings', 'user_id'), ('ratings', 'movie_id'), ('ratings', 'ts_epoch'),
        ('movies', 'movie_id'), ('movies', 'release_year')
)
SELECT
    table_name,
    name AS column_name,
    count(value) AS n_values,
    min(value)::VARCHAR AS lowest,
    max(value)::VARCHAR AS highest
FROM wanted LEFT JOIN whole_numbers USING (table_name, name)
GROUP BY ALL
UNION ALL
SELECT 'ratings', 'rating', count(*), min(rating)::VARCHAR, max(rating)::VARCHAR FROM ratings WHERE NOT isnan(rating)
