-- uses: ranked_lists, clean_ratings
WITH experienced AS (
    SELECT user_id FROM clean_ratings WHERE rated_at < TIMESTAMP '2024-01-01' GROUP BY user_id HAVING count(*) >= 10
),
offers AS (
    SELECT *, if(user_id IN (SELECT user_id FROM experienced), 'collab', 'content') AS chosen_model
    FROM ranked_lists
    WHERE rank <= 10 AND model_name IN ('collab', 'content', 'neural')
)
SELECT user_id, movie_id, score, rank, chosen_model, model_name AS used_model
FROM offers
QUALIFY dense_rank() OVER (PARTITION BY user_id ORDER BY model_name <> chosen_model, model_name) = 1
