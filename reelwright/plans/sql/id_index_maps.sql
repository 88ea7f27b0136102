-- uses: clean_ratings
SELECT 'user' AS entity, user_id AS natural_id, row_number() OVER (ORDER BY min(line_no)) - 1 AS idx
FROM clean_ratings
GROUP BY user_id
UNION ALL
SELECT 'movie', movie_id, row_number() OVER (ORDER BY min(line_no)) - 1 FROM clean_ratings GROUP BY movie_id
