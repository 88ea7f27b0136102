WITH objects AS (
    SELECT meta_id, fetched_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM movie_details
    WHERE http_status = 200
)
SELECT
    *,
    document -> '$.genres[*]' AS genre_entries,
    (document -> '$.credits.cast[*]')[1:10] AS cast_entries,
    document -> '$.credits.crew[*]' AS crew_entries,
    list_filter(crew_entries, lambda entry: (entry ->> 'job') = 'Director') AS director_entries
FROM objects
WHERE json_type(document) = 'OBJECT' AND len(json_keys(document)) > 0
QUALIFY row_number() OVER (PARTITION BY meta_id ORDER BY fetched_at DESC) = 1
