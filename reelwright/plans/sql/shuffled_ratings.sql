-- uses: clean_ratings
SELECT
    user_id,
    movie_id,
    rating,
    row_number() OVER (ORDER BY md5('42:' || user_id || ':' || movie_id), user_id, movie_id) AS place,
    count(*) OVER () AS n
FROM clean_ratings
