WITH documents (collection, id, ingest_seq, content) AS (
    SELECT 'movie_genres', id, ingest_seq, to_json([name]) FROM movie_genres
    UNION ALL
    SELECT 'movie_details', id, ingest_seq, to_json(struct_pack(*COLUMNS(* EXCLUDE (ingest_seq, run_date))))
    FROM movie_details
    UNION ALL
    SELECT 'actor_details', id, ingest_seq, to_json(struct_pack(*COLUMNS(* EXCLUDE (ingest_seq, run_date))))
    FROM actor_details
    UNION ALL
    SELECT 'director_details', id, ingest_seq, to_json(struct_pack(*COLUMNS(* EXCLUDE (ingest_seq, run_date))))
    FROM director_details
)
SELECT collection, id,
       CASE WHEN id IS NULL THEN 'null_key'
            WHEN count(DISTINCT content) > 1 THEN 'conflict' ELSE 'repeat' END AS problem,
       count(*) AS n_rows, count(DISTINCT content) AS n_versions, min(ingest_seq) AS first_seq
FROM documents
GROUP BY collection, id
HAVING id IS NULL OR count(*) > 1
