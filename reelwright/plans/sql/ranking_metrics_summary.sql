-- uses: ranked_lists, user_ranking_metrics, list_diversity_novelty
WITH measured AS (SELECT * FROM user_ranking_metrics JOIN list_diversity_novelty USING (model_name, user_id, k)),
cells AS (UNPIVOT measured ON "precision", recall, f1, ndcg, diversity, novelty INTO NAME metric VALUE value),
expected AS (
    SELECT *
    FROM (SELECT DISTINCT model_name FROM ranked_lists),
        unnest(['precision', 'recall', 'f1', 'ndcg', 'diversity', 'novelty']) AS metrics(metric),
        unnest([5, 10, 20]) AS cutoffs(k)
)
SELECT
    model_name,
    metric,
    k,
    coalesce(avg(value), 0) AS mean_value,
    coalesce(stddev_pop(value), 0) AS std_value,
    count(value) AS n_users
FROM expected LEFT JOIN cells USING (model_name, metric, k)
GROUP BY ALL
