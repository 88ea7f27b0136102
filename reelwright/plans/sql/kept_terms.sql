-- uses: overview_tokens, term_counts
SELECT
    term,
    count(*) AS doc_count,
    sum(occurrences)::BIGINT AS term_count,
    ln((1 + (SELECT count(*) FROM overview_tokens)) / (1 + doc_count)) + 1 AS idf
FROM term_counts
GROUP BY term
HAVING doc_count BETWEEN 2 AND 0.8 * (SELECT count(*) FROM overview_tokens)
ORDER BY term_count DESC, term
LIMIT 5000
