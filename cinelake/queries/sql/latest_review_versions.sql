SELECT *, count(*) OVER review AS n_sightings
FROM review_sightings
WINDOW review AS (PARTITION BY movie_id, author, "date", review_summary, review_text)
QUALIFY row_number() OVER (review ORDER BY ingest_seq DESC, pos) = 1
