-- uses: later_ratings
SELECT user_id, bool_or(rating >= 4) AS has_relevant
FROM later_ratings SEMI JOIN model_scores USING (user_id)
GROUP BY user_id
