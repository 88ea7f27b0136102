-- uses: enrichment_attempts
SELECT
    movie_id,
    title AS original_title,
    clean_title,
    release_year,
    genres AS genres_original,
    meta_id,
    coalesce(hit_title, '') AS meta_title,
    if(json_type(document, 'overview') = 'VARCHAR', document ->> 'overview', '') AS overview,
    if(json_type(document, 'tagline') = 'VARCHAR', document ->> 'tagline', '') AS tagline,
    coalesce(TRY_CAST(if(
        json_type(document, 'budget') ~ '.*INT|DOUBLE' AND TRY_CAST(document ->> 'budget' AS DOUBLE) % 1 = 0,
        document ->> 'budget', NULL
    ) AS BIGINT), 0) AS budget,
    coalesce(TRY_CAST(if(
        json_type(document, 'revenue') ~ '.*INT|DOUBLE' AND TRY_CAST(document ->> 'revenue' AS DOUBLE) % 1 = 0,
        document ->> 'revenue', NULL
    ) AS BIGINT), 0) AS revenue,
    TRY_CAST(if(
        json_type(document, 'runtime') ~ '.*INT|DOUBLE' AND TRY_CAST(document ->> 'runtime' AS DOUBLE) % 1 = 0,
        document ->> 'runtime', NULL
    ) AS INTEGER) AS runtime,
    if(json_type(document, 'vote_average') ~ '.*INT|DOUBLE', document ->> 'vote_average', NULL)::DOUBLE AS vote_average,
    TRY_CAST(if(
        json_type(document, 'vote_count') ~ '.*INT|DOUBLE' AND TRY_CAST(document ->> 'vote_count' AS DOUBLE) % 1 = 0,
        document ->> 'vote_count', NULL
    ) AS BIGINT) AS vote_count,
    if(json_type(document, 'popularity') ~ '.*INT|DOUBLE', document ->> 'popularity', NULL)::DOUBLE AS popularity,
    if(json_type(document, 'release_date') = 'VARCHAR', document ->> 'release_date', NULL) AS release_date,
    [entry ->> 'name' FOR entry IN genre_entries] AS genre_names,
    [entry ->> 'name' FOR entry IN cast_entries] AS cast_names,
    [entry ->> 'name' FOR entry IN director_entries] AS directors
FROM enrichment_attempts
WHERE outcome = 'enriched'
