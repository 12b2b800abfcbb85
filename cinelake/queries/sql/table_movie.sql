SELECT * EXCLUDE (ingest_seq, run_date)
FROM movie_versions
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY ingest_seq) = 1
