-- uses: enrichment_outcomes, enrich_movies
SELECT
    count(*) AS total_processed,
    count(*) FILTER (outcome = 'enriched') AS n_enriched,
    count(*) FILTER (outcome = 'no_search_results') AS n_no_search_results,
    count(*) FILTER (outcome = 'details_fetch_failed') AS n_details_fetch_failed,
    count(*) FILTER (outcome = 'exception') AS n_exception,
    coalesce(100 * n_enriched / nullif(total_processed, 0), 0) AS success_percent,
    avg(vote_average) AS avg_vote_average,
    avg(vote_count) AS avg_vote_count,
    avg(nullif(length(overview), 0)) AS length_mean,
    median(nullif(length(overview), 0)) AS length_median,
    min(nullif(length(overview), 0))::INTEGER AS length_min,
    max(nullif(length(overview), 0))::INTEGER AS length_max
FROM enrichment_outcomes LEFT JOIN enrich_movies USING (movie_id)
