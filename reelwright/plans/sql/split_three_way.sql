-- uses: shuffled_ratings
SELECT
    user_id,
    movie_id,
    rating,
    CASE WHEN place <= 7 * n // 10 THEN 'train' WHEN place <= 7 * n // 10 + 3 * n // 20 THEN 'validation'
        ELSE 'test' END AS split
FROM shuffled_ratings
