SELECT *, row_number() OVER (PARTITION BY model_name, user_id ORDER BY score DESC, movie_id)::INTEGER AS rank
FROM (SELECT DISTINCT model_name, user_id, movie_id, score FROM model_scores WHERE isfinite(score))
QUALIFY rank <= 40
