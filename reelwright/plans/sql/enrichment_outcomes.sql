-- uses: enrichment_attempts
SELECT movie_id, if(outcome = 'exception', title, clean_title) AS title, outcome, meta_id FROM enrichment_attempts
