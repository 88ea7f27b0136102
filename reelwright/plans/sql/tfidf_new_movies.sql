-- uses: kept_terms
WITH texts AS (
    SELECT
        movie_id,
        regexp_split_to_array(regexp_replace(lower(overview), '[^a-z\t-\r\x{85}\pZ]', '', 'g'), '[^a-z]+') AS words
    FROM new_movies
),
placed AS (SELECT movie_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
tokens AS (
    SELECT movie_id, coalesce(lemma, word) AS token, lead(token) OVER (PARTITION BY movie_id ORDER BY place) AS follower
    FROM placed LEFT JOIN lexicon USING (word)
    WHERE length(word) >= 3 AND is_stop IS NOT TRUE
),
terms AS (SELECT movie_id, unnest([token, token || ' ' || follower]) AS term FROM tokens),
raw_weights AS (SELECT movie_id, term, sum(idf) AS raw FROM terms JOIN kept_terms USING (term) GROUP BY ALL)
SELECT movie_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight FROM raw_weights
