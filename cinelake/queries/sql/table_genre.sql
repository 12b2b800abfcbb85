SELECT id AS genre_id, first(name ORDER BY ingest_seq) AS name
FROM movie_genres
WHERE id IS NOT NULL
GROUP BY id
