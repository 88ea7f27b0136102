-- uses: content_vectors
WITH cells AS (
    SELECT *, coalesce(value / nullif(sqrt(sum(value * value) OVER (PARTITION BY movie_id)), 0), 0) AS weight
    FROM content_vectors
    WHERE kind IN ('genre', 'number')
),
cosines AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, sum(a.weight * b.weight) AS similarity
    FROM cells AS a JOIN cells AS b USING (kind, feature)
    WHERE a.movie_id <> b.movie_id
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS rank
FROM cosines
QUALIFY rank <= 20
