-- uses: clean_ratings
SELECT
    * EXCLUDE (line_no),
    if(row_number() OVER (ORDER BY rated_at, user_id, movie_id) <= 4 * count(*) OVER () // 5, 'train', 'test') AS split
FROM clean_ratings
