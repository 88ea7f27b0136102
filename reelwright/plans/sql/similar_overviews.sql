-- uses: tfidf_weights
SELECT a.movie_id, b.movie_id AS neighbour_id, sum(a.weight * b.weight) AS similarity
FROM tfidf_weights AS a JOIN tfidf_weights AS b USING (term)
GROUP BY ALL
HAVING round(similarity, 9) >= 0.1
