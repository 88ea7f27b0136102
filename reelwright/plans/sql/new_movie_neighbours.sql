-- uses: enrich_movies, unit_content_vectors
WITH names AS (
    SELECT movie_id, 'genre' AS kind, unnest(genre_names) AS feature FROM new_movies
    UNION
    SELECT movie_id, 'actor', unnest(cast_names[1:5]) FROM new_movies
    UNION
    SELECT movie_id, 'director', unnest(directors) FROM new_movies
),
numbers AS (
    SELECT
        movie_id,
        (coalesce(release_year, 2020) - (SELECT min(release_year) FROM enrich_movies))
            / (SELECT nullif(max(release_year) - min(release_year), 0) FROM enrich_movies) AS year,
        vote_average / 10 AS vote,
        runtime / (SELECT nullif(max(runtime), 0) FROM enrich_movies) AS length
    FROM new_movies
),
cells AS (
    SELECT *, 1::DOUBLE AS value FROM names SEMI JOIN unit_content_vectors USING (kind, feature)
    UNION ALL
    SELECT movie_id, 'number', unnest(['year', 'vote', 'runtime']), unnest([ifnull(x, 0) FOR x IN [year, vote, length]])
    FROM numbers
),
announced AS (SELECT *, value / nullif(sqrt(sum(value * value) OVER (PARTITION BY movie_id)), 0) AS weight FROM cells),
cosines AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, sum(a.weight * b.weight) AS similarity
    FROM announced AS a JOIN unit_content_vectors AS b USING (kind, feature)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS rank
FROM cosines
WHERE round(similarity, 9) > 0.1
QUALIFY rank <= 10
