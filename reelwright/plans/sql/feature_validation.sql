-- uses: overview_tokens, kept_terms, tfidf_weights, embedding_contributors, genre_multi_hot, numeric_features
WITH counts AS (
    SELECT
        (SELECT count(*) FROM genre_multi_hot) AS n_movies,
        (SELECT count(*) FROM overview_tokens) AS n_docs,
        (SELECT count(*) FROM kept_terms) AS n_terms,
        (SELECT count(*) FROM tfidf_weights) AS n_weights,
        (SELECT max(weight) FROM tfidf_weights) AS max_weight,
        (SELECT count(*) FROM embedding_contributors WHERE n_actors + n_directors = 0) AS zero_embeddings,
        (SELECT avg(n_genres) FROM genre_multi_hot) AS genres_per_movie,
        (SELECT count(*) FROM (UNPIVOT numeric_features ON COLUMNS('z_.*')) WHERE NOT isfinite(value)) AS bad_numbers
)
SELECT
    n_movies,
    n_docs,
    n_terms,
    1 - n_weights / nullif(n_docs * n_terms, 0) AS text_sparsity,
    n_weights / nullif(n_docs, 0) AS terms_per_doc,
    max_weight,
    100 * n_docs / nullif(n_movies, 0) AS text_coverage,
    zero_embeddings,
    genres_per_movie,
    bad_numbers,
    list_avg([1 - text_sparsity, 1 - zero_embeddings / nullif(n_movies, 0), if(bad_numbers = 0, 1, 0.8)]) AS quality,
    CASE WHEN quality >= 0.9 THEN 'Excellent' WHEN quality >= 0.7 THEN 'Good' WHEN quality >= 0.5 THEN 'Fair'
        ELSE 'Poor' END AS grade
FROM counts
