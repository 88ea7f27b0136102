-- uses: enrich_movies
WITH credits AS (SELECT DISTINCT movie_id, unnest(cast_names) AS name FROM enrich_movies),
with_actor AS (
    SELECT *, (SELECT name FROM credits GROUP BY name ORDER BY count(*) DESC, name LIMIT 1) AS actor FROM enrich_movies
)
SELECT
    movie_id,
    meta_title,
    release_year,
    actor,
    coalesce(list_contains(cast_names, actor), false) AS has_actor,
    list_contains(genre_names, 'Action') AS has_genre
FROM with_actor
WHERE has_actor OR has_genre
