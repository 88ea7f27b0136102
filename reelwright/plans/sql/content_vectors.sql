-- uses: enrich_movies
WITH numbers AS (
    SELECT
        movie_id,
        (coalesce(release_year, median(release_year) OVER ()) - min(release_year) OVER ())
            / nullif(max(release_year) OVER () - min(release_year) OVER (), 0) AS year,
        coalesce(vote_average, median(vote_average) OVER ()) / 10 AS vote,
        coalesce(runtime, median(runtime) OVER ()) / nullif(max(runtime) OVER (), 0) AS runtime
    FROM enrich_movies
)
SELECT movie_id, 'genre' AS kind, unnest(genre_names) AS feature, 1::DOUBLE AS value FROM enrich_movies
UNION
SELECT movie_id, 'actor', unnest(cast_names[1:5]), 1 FROM enrich_movies
UNION
SELECT movie_id, 'director', unnest(directors), 1 FROM enrich_movies
UNION
SELECT movie_id, 'number', unnest(['year', 'vote', 'runtime']), unnest([ifnull(x, 0) FOR x IN [year, vote, runtime]])
FROM numbers
