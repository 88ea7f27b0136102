-- uses: enrich_movies
WITH counts AS (
    SELECT
        count(*) AS n_movies,
        count(*) FILTER (overview <> '') AS overview,
        count(*) FILTER (len(cast_names) > 0) AS cast_names,
        count(*) FILTER (len(directors) > 0) AS directors,
        count(*) FILTER (len(genre_names) > 0) AS genre_names,
        count(vote_average) AS vote_average,
        count(runtime) AS runtime,
        count(*) FILTER (budget > 0) AS budget,
        count(*) FILTER (revenue > 0) AS revenue
    FROM enrich_movies
)
SELECT feature, n_available, n_movies, 100 * n_available / nullif(n_movies, 0) AS percent_available
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_movies)) INTO NAME feature VALUE n_available)
