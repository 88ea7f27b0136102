WITH parsed AS (
    SELECT
        movie_id,
        title,
        regexp_replace(title, '\([0-9]{4}\)[\t-\r\x{85}\pZ]*$', '') AS without_year,
        TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)[\t-\r\x{85}\pZ]*$', 1) AS INTEGER) AS release_year,
        coalesce(genres, '(no genres listed)') AS genres
    FROM movies
    WHERE regexp_matches(title, '[^\t-\r\x{85}\pZ]')
)
SELECT
    movie_id,
    title,
    regexp_replace(without_year, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS clean_title,
    release_year,
    genres,
    len(list_filter(
        string_split(genres, '|'),
        lambda part: regexp_matches(part, '[^\t-\r\x{85}\pZ]') AND part <> '(no genres listed)'
    ))::INTEGER AS genre_count,
    coalesce(release_year < 1888 OR release_year > 2030, false) AS year_suspect
FROM parsed
