-- uses: content_vectors
SELECT *, coalesce(value / nullif(sqrt(sum(value * value) OVER (PARTITION BY movie_id)), 0), 0) AS weight
FROM content_vectors
