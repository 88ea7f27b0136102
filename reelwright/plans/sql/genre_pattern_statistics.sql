-- uses: genre_statistics, genre_links, clean_ratings
WITH patterns AS (
    SELECT pattern, any_value(expression ORDER BY is_name) AS expression
    FROM (
        SELECT pattern, pattern AS expression, false AS is_name
        FROM unnest(['Music', 'Fi(lm|ction)', '^(Action|Adventure)$']) AS given(pattern)
        UNION ALL
        (SELECT genre, regexp_escape(genre), true FROM genre_statistics WHERE genre <> '' ORDER BY rank LIMIT 10)
    )
    GROUP BY pattern
),
matches AS (
    SELECT pattern, mode, movie_id, genre
    FROM (FROM patterns, unnest(['whole', 'contains']) AS modes(mode))
    LEFT JOIN genre_links ON if(mode = 'whole', regexp_full_match(genre, expression), regexp_matches(genre, expression))
),
names AS (
    SELECT pattern, mode, list_sort(list_distinct(list(genre))) AS matched_genres, count(DISTINCT movie_id) AS n_movies
    FROM matches
    GROUP BY ALL
),
pooled AS (
    SELECT pattern, mode, count(rating) AS n_ratings, avg(rating) AS avg_rating
    FROM (SELECT DISTINCT pattern, mode, movie_id FROM matches) LEFT JOIN clean_ratings USING (movie_id)
    GROUP BY ALL
)
SELECT * FROM names JOIN pooled USING (pattern, mode)
