-- uses: similar_overviews
SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS rank
FROM similar_overviews
WHERE movie_id <> neighbour_id
QUALIFY rank <= 50
