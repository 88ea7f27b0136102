-- uses: clean_ratings
WITH counts AS (
    SELECT 'rating' AS dimension, rating AS bucket, count(*) AS n_ratings FROM clean_ratings GROUP BY rating
    UNION ALL
    SELECT 'hour', hour(rated_at), count(*) FROM clean_ratings GROUP BY hour(rated_at)
)
SELECT
    *,
    n_ratings / (SELECT count(*) FROM clean_ratings) AS share,
    row_number() OVER (PARTITION BY dimension ORDER BY n_ratings DESC, bucket) = 1 AS is_peak,
    row_number() OVER (PARTITION BY dimension ORDER BY n_ratings, bucket) = 1 AS is_lowest
FROM counts
