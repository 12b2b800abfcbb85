SELECT imdb_id, first(id ORDER BY origin, ingest_seq DESC) AS movie_id, min(origin) AS origin,
       count(DISTINCT id) AS n_ids
FROM (
    SELECT imdb_id, id, ingest_seq, 'details' AS origin FROM movie_details
    UNION ALL SELECT imdb_id, id, ingest_seq, 'tracked' FROM top_popular_movies_details
)
WHERE imdb_id IS NOT NULL AND id IS NOT NULL
GROUP BY imdb_id
