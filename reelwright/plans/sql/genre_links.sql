-- uses: normalize_genres
SELECT movie_id, unnest(genres_list) AS genre, len(genres_list) AS n_genres FROM normalize_genres
