-- uses: later_ratings
WITH pairs AS (
    SELECT
        model_name,
        estimate,
        abs(estimate - rating) AS miss,
        unnest(['all', round_even(rating, 0)::INTEGER::VARCHAR]) AS band
    FROM (SELECT DISTINCT * FROM model_scores WHERE isfinite(estimate)) JOIN later_ratings USING (user_id, movie_id)
)
SELECT
    model_name,
    band,
    count(*) AS n_pairs,
    sqrt(avg(miss * miss)) AS rmse,
    avg(miss) AS mae,
    stddev_samp(miss) AS error_std,
    avg(estimate) AS estimate_mean,
    stddev_samp(estimate) AS estimate_std
FROM pairs
GROUP BY ALL
