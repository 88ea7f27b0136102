-- uses: enrichment_attempts
SELECT
    movie_id,
    [(entry ->> 'id')::BIGINT FOR entry IN genre_entries] AS genre_ids,
    [entry ->> 'name' FOR entry IN json_extract(document, '$.production_companies[*]')] AS companies,
    [entry ->> 'name' FOR entry IN json_extract(document, '$.production_countries[*]')] AS countries,
    [entry ->> 'english_name' FOR entry IN json_extract(document, '$.spoken_languages[*]')] AS languages,
    [entry ->> 'name' FOR entry IN json_extract(document, '$.keywords.keywords[*]')] AS keywords,
    if(json_type(document, 'status') = 'VARCHAR', document ->> 'status', '') AS status,
    if(json_type(document, 'original_language') = 'VARCHAR', document ->> 'original_language', '') AS original_language,
    if(json_type(document, 'homepage') = 'VARCHAR', document ->> 'homepage', '') AS homepage,
    if(json_type(document, 'external_id') = 'VARCHAR', document ->> 'external_id', '') AS external_id,
    coalesce((document -> 'adult')::VARCHAR = 'true', false) AS adult,
    coalesce((document -> 'video')::VARCHAR = 'true', false) AS video
FROM enrichment_attempts
WHERE outcome = 'enriched'
