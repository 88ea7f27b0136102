-- uses: clean_movies, latest_documents
WITH first_hits AS (
    SELECT * FROM search_hits QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY hit_no) = 1
)
SELECT
    *,
    CASE
        WHEN hit_no IS NULL THEN 'no_search_results'
        WHEN document IS NULL THEN 'details_fetch_failed'
        WHEN len(list_filter(
            genre_entries || cast_entries || director_entries,
            lambda entry: json_type(entry, '$.name') IS DISTINCT FROM 'VARCHAR'
        )) > 0 THEN 'exception'
        ELSE 'enriched'
    END AS outcome
FROM clean_movies LEFT JOIN first_hits USING (movie_id) LEFT JOIN latest_documents USING (meta_id)
