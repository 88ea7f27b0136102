WITH last_lines AS (
    SELECT * FROM ratings QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY line_no DESC) = 1
)
SELECT user_id, movie_id, rating, make_timestamp(ts_epoch * 1000000) AS rated_at, line_no
FROM last_lines
WHERE rating BETWEEN 0.5 AND 5 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND ts_epoch <= 1735689600
