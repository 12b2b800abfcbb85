-- The offered rows with the decision of a load into an empty warehouse.
WITH first_documents AS (
    SELECT table_name, collection, id AS key, min(ingest_seq) AS ingest_seq
    FROM (
        SELECT 'genre' AS table_name, 'movie_genres' AS collection, id, ingest_seq FROM movie_genres
        UNION ALL SELECT 'movie', 'movie_details', id, ingest_seq FROM movie_details
        UNION ALL SELECT 'actor', 'actor_details', id, ingest_seq FROM actor_details
        UNION ALL SELECT 'director', 'director_details', id, ingest_seq FROM director_details
    )
    GROUP BY ALL
), loaded_parents AS (
    SELECT table_name, key FROM first_documents ANTI JOIN check_column_types USING (collection, ingest_seq)
)
SELECT o.*,
       CASE WHEN too_long OR (o.table_name IN ('genre', 'movie', 'actor', 'director') AND own.key IS NULL)
                THEN 'bad_value'
            WHEN (o.film IS NOT NULL AND f.key IS NULL) OR (o.other IS NOT NULL AND p.key IS NULL) THEN 'orphan'
            ELSE 'loaded' END AS decision
FROM offered_rows o
LEFT JOIN loaded_parents own ON own.table_name = o.table_name AND own.key = o.key
LEFT JOIN loaded_parents f ON f.table_name = 'movie' AND f.key = o.film
LEFT JOIN loaded_parents p ON p.table_name = o.other_table AND p.key = o.other
