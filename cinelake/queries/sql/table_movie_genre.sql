SELECT DISTINCT movie_id, genre.id AS genre_id
FROM (SELECT id AS movie_id, unnest(genres) AS genre FROM movie_details)
WHERE genre IS NOT NULL
