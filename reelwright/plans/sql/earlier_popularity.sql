-- uses: clean_ratings
SELECT movie_id, count(*) / max(count(*)) OVER () AS popularity
FROM clean_ratings
WHERE rated_at < TIMESTAMP '2024-01-01'
GROUP BY movie_id
