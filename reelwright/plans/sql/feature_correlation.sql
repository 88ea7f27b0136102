-- uses: numeric_features
WITH cells AS (UNPIVOT numeric_features ON COLUMNS('z_.*') INTO NAME feature VALUE z),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.z, b.z), 'nan') AS correlation
    FROM cells AS a JOIN cells AS b USING (movie_id)
    GROUP BY ALL
),
features AS (
    SELECT 'z_' || unnest(['vote_average', 'vote_count', 'popularity', 'runtime', 'budget', 'revenue', 'release_year'])
)
SELECT * FROM (FROM features AS a(feature_a), features AS b(feature_b)) LEFT JOIN measured USING (feature_a, feature_b)
