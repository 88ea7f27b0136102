-- uses: ranked_lists, asked_users, later_ratings, earlier_popularity, enrich_movies
WITH served AS (
    SELECT *, count(*) OVER (PARTITION BY model_name, movie_id) AS listings
    FROM ranked_lists SEMI JOIN asked_users USING (user_id)
    WHERE rank <= 10
),
per_user AS (
    SELECT model_name, avg(1 - popularity) AS novelty
    FROM served JOIN earlier_popularity USING (movie_id)
    GROUP BY model_name, user_id
),
novelties AS (SELECT model_name, avg(novelty) AS mean_novelty FROM per_user GROUP BY model_name)
SELECT
    model_name,
    count(movie_id) AS n_recs,
    count(DISTINCT movie_id) AS n_movies,
    coalesce(n_movies / (SELECT nullif(count(*), 0) FROM enrich_movies), 0) AS catalog_coverage,
    coalesce(n_movies / (SELECT nullif(count(DISTINCT movie_id), 0) FROM later_ratings), 0) AS test_coverage,
    coalesce(n_movies / nullif(n_recs, 0), 0) AS unique_ratio,
    coalesce(n_recs / (SELECT nullif(count(*), 0) FROM asked_users), 0) AS avg_list_length,
    coalesce(1 - max(listings) / n_recs, 0) AS diversity,
    coalesce(mean_novelty, 0) AS novelty
FROM (SELECT DISTINCT model_name FROM ranked_lists)
LEFT JOIN served USING (model_name)
LEFT JOIN novelties USING (model_name)
GROUP BY model_name, mean_novelty
