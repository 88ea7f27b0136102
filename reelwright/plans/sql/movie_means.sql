-- uses: clean_ratings
SELECT movie_id, count(*) AS num_ratings, round_even(sum(rating) / count(*) * 100, 0) / 100 AS avg_rating
FROM clean_ratings
GROUP BY movie_id
