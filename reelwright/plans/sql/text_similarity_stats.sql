-- uses: overview_tokens, similar_overviews
SELECT
    (SELECT count(*) FROM overview_tokens) AS n_docs,
    count(*) AS n_pairs,
    count(*) / (SELECT nullif(count(*) * count(*), 0) FROM overview_tokens) AS pair_share,
    avg(similarity) AS mean_similarity,
    min(similarity) AS min_similarity,
    max(similarity) AS max_similarity
FROM similar_overviews
