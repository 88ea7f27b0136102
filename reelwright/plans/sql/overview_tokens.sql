-- uses: enrich_movies
WITH texts AS (
    SELECT
        movie_id,
        regexp_split_to_array(regexp_replace(lower(overview), '[^a-z\t-\r\x{85}\pZ]', '', 'g'), '[^a-z]+') AS words
    FROM enrich_movies
    WHERE overview <> ''
),
placed AS (SELECT movie_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
kept AS (
    SELECT movie_id, list(coalesce(lemma, word) ORDER BY place) AS tokens
    FROM placed LEFT JOIN lexicon USING (word)
    WHERE length(word) >= 3 AND is_stop IS NOT TRUE
    GROUP BY movie_id
)
SELECT movie_id, coalesce(tokens, []) AS tokens FROM texts LEFT JOIN kept USING (movie_id)
