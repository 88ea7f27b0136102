-- uses: term_counts, kept_terms
SELECT movie_id, term, occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY movie_id)) AS weight
FROM term_counts JOIN kept_terms USING (term)
