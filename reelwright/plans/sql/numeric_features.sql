-- uses: enrich_movies
WITH inputs AS (
    SELECT
        movie_id,
        coalesce(vote_average, 0) AS z_vote_average,
        ln(1 + greatest(vote_count, 0)) AS z_vote_count,
        ln(1 + greatest(popularity, 0)) AS z_popularity,
        coalesce(runtime, 0) AS z_runtime,
        ln(1 + greatest(budget, 0)) AS z_budget,
        ln(1 + greatest(revenue, 0)) AS z_revenue,
        coalesce(release_year, 0) AS z_release_year
    FROM enrich_movies
)
SELECT
    movie_id,
    coalesce((COLUMNS('z_.*') - avg(COLUMNS('z_.*')) OVER ()) / nullif(stddev_pop(COLUMNS('z_.*')) OVER (), 0), 0)
FROM inputs
