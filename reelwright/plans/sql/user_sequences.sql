-- uses: clean_ratings
SELECT user_id, list(movie_id ORDER BY rated_at, movie_id) AS movie_ids, count(*)::INTEGER AS seq_length
FROM clean_ratings
WHERE rating >= 3.5
GROUP BY user_id
HAVING count(*) >= 2
