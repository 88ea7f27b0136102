-- uses: enrich_movies
WITH genre_order AS (
    SELECT coalesce(list(DISTINCT genre ORDER BY genre), []) AS names
    FROM (SELECT unnest(genre_names) AS genre FROM enrich_movies)
)
SELECT
    movie_id,
    [list_contains(genre_names, name)::INTEGER FOR name IN names] AS flags,
    list_unique(genre_names)::INTEGER AS n_genres
FROM enrich_movies, genre_order
