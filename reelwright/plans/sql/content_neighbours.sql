-- uses: unit_content_vectors
WITH cosines AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, sum(a.weight * b.weight) AS similarity
    FROM unit_content_vectors AS a JOIN unit_content_vectors AS b USING (kind, feature)
    WHERE a.movie_id <> b.movie_id
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS rank
FROM cosines
WHERE round(similarity, 9) > 0.1
QUALIFY rank <= 10
