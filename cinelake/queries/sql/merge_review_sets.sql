WITH kept AS (
    SELECT *
    FROM review_entries
    JOIN (SELECT imdb_id, min(ingest_seq) AS opener FROM movie_reviews GROUP BY imdb_id) USING (imdb_id)
    QUALIFY ingest_seq = opener OR 1 = row_number() OVER (
        PARTITION BY imdb_id, review_summary, review_text, rating, author, review_date, helpful, not_helpful
        ORDER BY ingest_seq, pos)
)
SELECT imdb_id, row_number() OVER (PARTITION BY imdb_id ORDER BY ingest_seq, kept.pos) - 1 AS pos, ingest_seq,
       review_summary, review_text, rating, author, review_date, helpful, not_helpful
FROM kept
