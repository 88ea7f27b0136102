-- uses: enrich_movies, tfidf_weights
SELECT
    movie_id,
    meta_title,
    release_year,
    overview <> '' AS has_tfidf,
    true AS has_embeddings,
    true AS has_metadata,
    coalesce(n, 0)::INTEGER AS n_terms,
    list_unique(genre_names)::INTEGER AS n_genres
FROM enrich_movies LEFT JOIN (SELECT movie_id, count(*) AS n FROM tfidf_weights GROUP BY movie_id) USING (movie_id)
