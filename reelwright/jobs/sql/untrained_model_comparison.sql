-- uses: split_random, untrained_model_lists, enrich_movies
WITH gains AS (
    SELECT
        *,
        2 ** (greatest(0, rating - 2) / 3) - 1 AS gain,
        row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal_rank
    FROM split_random
    WHERE split = 'test'
),
ideals AS (
    SELECT
        user_id,
        nullif(count(*) FILTER (rating >= 4), 0) AS n_relevant,
        sum(gain / log2(ideal_rank + 1)) FILTER (ideal_rank <= 10) AS ideal
    FROM gains
    GROUP BY user_id
),
known AS (
    SELECT movie_id, count(*) / max(count(*)) OVER () AS popularity
    FROM split_random
    WHERE split = 'train'
    GROUP BY movie_id
),
per_user AS (
    SELECT
        model_name,
        n_relevant,
        count(*) AS n_listed,
        count(*) FILTER (rating >= 4) AS hits,
        coalesce(sum(gain / log2(rank + 1)) / nullif(ideal, 0), 0) AS ndcg,
        avg(1 - popularity) AS novelty
    FROM untrained_model_lists
    JOIN ideals USING (user_id)
    LEFT JOIN gains USING (user_id, movie_id)
    LEFT JOIN known USING (movie_id)
    GROUP BY model_name, user_id, n_relevant, ideal
),
breadth AS (
    SELECT model_name, count(*) AS n_movies, 1 - max(n) / sum(n) AS diversity
    FROM (SELECT model_name, count(*) AS n FROM untrained_model_lists GROUP BY model_name, movie_id)
    GROUP BY model_name
)
SELECT
    model_name,
    (SELECT count(*) FROM ideals) AS users_asked,
    avg(hits / n_listed) FILTER (n_relevant > 0) AS "precision",
    avg(hits / n_relevant) AS recall,
    avg(2 * hits / (n_listed + n_relevant)) AS f1,
    avg(ndcg) AS ndcg,
    count(*) / (SELECT count(*) FROM ideals) AS success_rate,
    n_movies / (SELECT count(*) FROM enrich_movies) AS catalog_coverage,
    diversity,
    avg(novelty) AS novelty
FROM per_user JOIN breadth USING (model_name)
GROUP BY model_name, n_movies, diversity
