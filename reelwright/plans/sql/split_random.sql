-- uses: shuffled_ratings
SELECT user_id, movie_id, rating, if(place <= 4 * n // 5, 'train', 'test') AS split FROM shuffled_ratings
