-- uses: clean_movies
WITH defaults(spelling, genre) AS (
    SELECT lower(name), name
    FROM unnest([
        'Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Family',
        'Fantasy', 'Film-Noir', 'Horror', 'IMAX', 'Musical', 'Mystery', 'Romance', 'Thriller', 'War', 'Western'
    ]) AS standard(name)
    UNION ALL
    VALUES
        ('sci-fi', 'Science Fiction'), ('sci fi', 'Science Fiction'), ('scifi', 'Science Fiction'),
        ('suspense', 'Thriller'), ('romantic', 'Romance'), ('animated', 'Animation'), ('music', 'Musical'),
        ('children', 'Children''s'), ('kids', 'Children''s'), ('noir', 'Film-Noir'), ('(no genres listed)', 'Unknown')
),
parts AS (
    SELECT
        movie_id,
        generate_subscripts(string_split(genres, '|'), 1) AS place,
        regexp_replace(unnest(string_split(genres, '|')), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS part
    FROM clean_movies
),
mapped AS (
    SELECT movie_id, coalesce(genre_aliases.genre, defaults.genre, part) AS name, min(place) AS place
    FROM parts
    LEFT JOIN genre_aliases ON genre_aliases.spelling = lower(part)
    LEFT JOIN defaults ON defaults.spelling = lower(part)
    GROUP BY ALL
)
SELECT movie_id, list(name ORDER BY place) AS genres_list, string_agg(name, '|' ORDER BY place) AS genres_normalized
FROM mapped
GROUP BY movie_id
