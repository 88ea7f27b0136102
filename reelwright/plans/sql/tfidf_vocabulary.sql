-- uses: kept_terms, tfidf_weights
SELECT
    term,
    row_number() OVER (ORDER BY term)::INTEGER - 1 AS term_index,
    doc_count,
    term_count,
    idf,
    sum(weight) AS total_weight,
    row_number() OVER (ORDER BY round(total_weight, 9) DESC, term)::INTEGER AS weight_rank
FROM kept_terms JOIN tfidf_weights USING (term)
GROUP BY term, doc_count, term_count, idf
