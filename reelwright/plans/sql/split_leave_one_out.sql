-- uses: shuffled_ratings
SELECT user_id, movie_id, rating, if(count(*) OVER own >= 10 AND place = min(place) OVER own, 'test', 'train') AS split
FROM shuffled_ratings
WINDOW own AS (PARTITION BY user_id)
