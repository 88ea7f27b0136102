-- uses: ranked_lists, user_ranking_metrics, overview_tokens, similar_overviews, earlier_popularity
WITH cuts AS (
    SELECT model_name, user_id, k, movie_id
    FROM user_ranking_metrics JOIN ranked_lists USING (model_name, user_id)
    WHERE rank <= k
),
described AS (SELECT * FROM cuts SEMI JOIN overview_tokens USING (movie_id)),
likeness AS (
    SELECT model_name, user_id, k, avg(coalesce(similarity, 0)) AS mean_similarity
    FROM described AS a
    JOIN described AS b USING (model_name, user_id, k)
    LEFT JOIN similar_overviews AS s ON s.movie_id = a.movie_id AND s.neighbour_id = b.movie_id
    WHERE a.movie_id < b.movie_id
    GROUP BY ALL
)
SELECT
    model_name,
    user_id,
    k,
    round(1 - coalesce(mean_similarity, 0), 9) AS diversity,
    round(coalesce(1 - avg(popularity), 0), 9) AS novelty
FROM cuts LEFT JOIN earlier_popularity USING (movie_id) LEFT JOIN likeness USING (model_name, user_id, k)
GROUP BY model_name, user_id, k, mean_similarity
