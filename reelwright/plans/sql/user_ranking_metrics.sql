-- uses: ranked_lists, later_ratings
WITH cutoffs(k) AS (VALUES (5), (10), (20)),
gains AS (
    SELECT
        *,
        2 ** (greatest(0, rating - 2) / 3) - 1 AS gain,
        row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal_rank
    FROM later_ratings
),
ideals AS (
    SELECT
        user_id,
        k,
        count(*) FILTER (rating >= 4) AS n_relevant,
        sum(gain / log2(ideal_rank + 1)) FILTER (ideal_rank <= k) AS ideal
    FROM gains, cutoffs
    GROUP BY ALL
)
SELECT
    model_name,
    user_id,
    k,
    (count(*) FILTER (rating >= 4))::INTEGER AS hits,
    hits / count(*) AS "precision",
    coalesce(hits / nullif(n_relevant, 0), 0) AS recall,
    2 * hits / (count(*) + n_relevant) AS f1,
    coalesce(sum(gain / log2(rank + 1)) / nullif(ideal, 0), 0) AS ndcg
FROM ranked_lists JOIN ideals USING (user_id) LEFT JOIN gains USING (user_id, movie_id)
WHERE rank <= k
GROUP BY model_name, user_id, k, n_relevant, ideal
