-- uses: enrich_movies
WITH regulars AS (
    SELECT name FROM (SELECT unnest(cast_names) AS name FROM enrich_movies) GROUP BY name HAVING count(*) >= 2
),
leads AS (
    SELECT movie_id, count(*) AS n
    FROM (SELECT movie_id, unnest(cast_names[1:5]) AS name FROM enrich_movies) JOIN regulars USING (name)
    GROUP BY movie_id
)
SELECT movie_id, coalesce(n, 0)::INTEGER AS n_actors, len(directors)::INTEGER AS n_directors
FROM enrich_movies LEFT JOIN leads USING (movie_id)
