SELECT DISTINCT * EXCLUDE (ingest_seq, pos) FROM review_sightings
