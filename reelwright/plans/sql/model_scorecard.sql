-- uses: ranked_lists, user_ranking_metrics, asked_users
WITH served AS (SELECT * FROM user_ranking_metrics JOIN asked_users USING (user_id) WHERE k = 10),
means AS (
    SELECT
        model_name,
        (SELECT count(*) FROM asked_users) AS users_asked,
        count(user_id) AS users_served,
        coalesce(count(user_id) / (SELECT nullif(count(*), 0) FROM asked_users), 0) AS success_rate,
        coalesce(avg(served."precision") FILTER (has_relevant), 0) AS "precision",
        coalesce(avg(served.recall) FILTER (has_relevant), 0) AS recall,
        coalesce(avg(served.f1) FILTER (has_relevant), 0) AS f1,
        coalesce(avg(served.ndcg), 0) AS ndcg,
        coalesce(stddev_pop(served."precision") FILTER (has_relevant), 0) AS precision_std,
        coalesce(stddev_pop(served.recall) FILTER (has_relevant), 0) AS recall_std,
        coalesce(stddev_pop(served.f1) FILTER (has_relevant), 0) AS f1_std,
        coalesce(stddev_pop(served.ndcg), 0) AS ndcg_std
    FROM (SELECT DISTINCT model_name FROM ranked_lists) LEFT JOIN served USING (model_name)
    GROUP BY model_name
)
SELECT *, row_number() OVER (ORDER BY round(f1, 9) DESC, model_name)::INTEGER AS f1_rank FROM means
