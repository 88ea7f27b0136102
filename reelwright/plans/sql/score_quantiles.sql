-- uses: ranked_lists
SELECT model_name, user_id, movie_id, rank, cume_dist() OVER (PARTITION BY model_name ORDER BY score) AS quantile
FROM ranked_lists
