-- uses: overview_tokens
WITH terms AS (
    SELECT movie_id, unnest(tokens || [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))]) AS term
    FROM overview_tokens
)
SELECT movie_id, term, count(*) AS occurrences FROM terms GROUP BY ALL
