SELECT imdb_id, row_number() OVER (PARTITION BY imdb_id ORDER BY "date" DESC NULLS LAST, ingest_seq, pos) AS review_no,
       ingest_seq, pos, "date", author
FROM review_entries
