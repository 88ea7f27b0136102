-- uses: clean_ratings
WITH counts AS (
    SELECT 'user' AS entity, count(*) AS n FROM clean_ratings GROUP BY user_id
    UNION ALL
    SELECT 'movie', count(*) FROM clean_ratings GROUP BY movie_id
)
SELECT
    entity,
    count(n) AS n_entities,
    count(*) FILTER (n = 1) AS n_single,
    count(*) FILTER (n >= 10) AS n_ten_plus,
    n_single / nullif(n_entities, 0) AS single_share,
    n_ten_plus / nullif(n_entities, 0) AS ten_plus_share,
    max(n) AS max_ratings,
    median(n) AS median_ratings
FROM (VALUES ('user'), ('movie')) AS entities(entity) LEFT JOIN counts USING (entity)
GROUP BY entity
