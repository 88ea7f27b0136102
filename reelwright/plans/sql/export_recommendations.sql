-- uses: ranked_lists, clean_movies, normalize_genres
SELECT
    model_name,
    user_id,
    movie_id,
    rank,
    round_even(score * 1000, 0) / 1000 AS score,
    coalesce(clean_title, 'Movie ' || movie_id) AS title,
    release_year,
    coalesce(genres_list, []) AS genres
FROM ranked_lists LEFT JOIN clean_movies USING (movie_id) LEFT JOIN normalize_genres USING (movie_id)
WHERE rank <= 10
