-- uses: ranked_lists, later_ratings
WITH grid AS (
    SELECT a::INTEGER AS collab_tenths, b::INTEGER AS content_tenths, (10 - a - b)::INTEGER AS neural_tenths
    FROM range(1, 9) AS firsts(a), range(1, 9) AS seconds(b)
    WHERE a + b < 10
),
sums AS (
    SELECT
        grid.*,
        user_id,
        movie_id,
        sum(score / 10 * CASE model_name
            WHEN 'collab' THEN collab_tenths WHEN 'content' THEN content_tenths ELSE neural_tenths END) AS blended
    FROM ranked_lists SEMI JOIN later_ratings USING (user_id), grid
    WHERE model_name IN ('collab', 'content', 'neural')
    GROUP BY ALL
),
blends AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY collab_tenths, content_tenths, user_id ORDER BY round(blended, 9) DESC, movie_id
        ) AS rank,
        if(rating >= 4, list_avg([(rank <= k)::INTEGER / k FOR k IN [5, 10, 20]]), 0) AS earned
    FROM sums LEFT JOIN later_ratings USING (user_id, movie_id)
),
results AS (
    SELECT grid.*, count(DISTINCT user_id) AS n_users, coalesce(sum(earned) / count(DISTINCT user_id), 0) AS score
    FROM grid LEFT JOIN blends USING (collab_tenths, content_tenths, neural_tenths)
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, collab_tenths, content_tenths) = 1 AS is_best FROM results
