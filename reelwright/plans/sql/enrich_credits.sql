-- uses: enrichment_attempts
SELECT
    movie_id,
    [(entry ->> 'id')::BIGINT FOR entry IN cast_entries] AS cast_ids,
    [coalesce(entry ->> 'character', '') FOR entry IN cast_entries] AS cast_characters,
    [(entry ->> 'id')::BIGINT FOR entry IN director_entries] AS director_ids,
    [entry ->> 'name' FOR entry IN crew_entries IF (entry ->> 'job') = 'Producer'][1:5] AS producers,
    [entry ->> 'name' FOR entry IN crew_entries IF (entry ->> 'department') = 'Writing'][1:5] AS writers,
    [
        entry ->> 'name' FOR entry IN crew_entries IF (entry ->> 'job') = 'Director of Photography'
    ][1:2] AS cinematographers,
    [
        entry ->> 'name' FOR entry IN crew_entries
        IF (entry ->> 'department') = 'Sound' AND contains(entry ->> 'job', 'Composer')
    ][1:2] AS composers
FROM enrichment_attempts
WHERE outcome = 'enriched'
