-- uses: clean_ratings
SELECT * FROM clean_ratings WHERE rated_at >= TIMESTAMP '2024-01-01'
