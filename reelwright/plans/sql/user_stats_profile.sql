-- uses: clean_ratings, genre_links
WITH totals AS (
    SELECT user_id, count(*) AS total_ratings, avg(rating) AS avg_rating, list(ceil(rating)) AS stars
    FROM clean_ratings
    GROUP BY user_id
),
per_genre AS (
    SELECT user_id, genre, count(*) AS n
    FROM clean_ratings JOIN genre_links USING (movie_id)
    WHERE genre NOT IN ('', 'Unknown')
    GROUP BY ALL
),
favorites AS (SELECT user_id, list(genre ORDER BY n DESC, genre)[1:3] AS names FROM per_genre GROUP BY user_id),
per_month AS (SELECT user_id, date_trunc('month', rated_at) AS start, count(*) AS n FROM clean_ratings GROUP BY ALL),
busiest AS (SELECT user_id, first(start ORDER BY n DESC, start) AS start FROM per_month GROUP BY user_id)
SELECT
    user_id,
    total_ratings,
    avg_rating,
    [len(list_filter(stars, lambda given: given = star)) FOR star IN [1, 2, 3, 4, 5]] AS star_counts,
    coalesce(names, []) AS favorite_genres,
    strftime(start, '%B %Y') AS most_active_month
FROM totals JOIN busiest USING (user_id) LEFT JOIN favorites USING (user_id)
