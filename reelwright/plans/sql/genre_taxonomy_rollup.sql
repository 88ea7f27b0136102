-- uses: clean_ratings, genre_links
WITH taxonomy(parent_genre, children) AS (
    VALUES
        ('Action & Adventure', ['Action', 'Adventure', 'War']),
        ('Comedy & Family', ['Comedy', 'Family', 'Children''s']),
        ('Drama & Romance', ['Drama', 'Romance']),
        ('Horror & Thriller', ['Horror', 'Thriller', 'Mystery']),
        ('Science Fiction & Fantasy', ['Science Fiction', 'Fantasy']),
        ('Documentary & Biography', ['Documentary']),
        ('Animation', ['Animation']),
        ('Musical & Arts', ['Musical']),
        ('Crime & Noir', ['Crime', 'Film-Noir']),
        ('Western', ['Western']),
        ('Other', ['Unknown', 'IMAX'])
),
members AS (SELECT DISTINCT parent_genre, movie_id FROM genre_links JOIN taxonomy ON list_contains(children, genre))
SELECT parent_genre, count(DISTINCT movie_id) AS n_movies, count(rating) AS n_ratings, avg(rating) AS avg_rating
FROM members LEFT JOIN clean_ratings USING (movie_id)
GROUP BY parent_genre
