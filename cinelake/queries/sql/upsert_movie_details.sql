SELECT * EXCLUDE (ingest_seq, run_date), min(run_date) OVER film AS first_run, max(run_date) OVER film AS last_run,
       count(DISTINCT run_date) OVER film AS n_runs
FROM movie_versions
WINDOW film AS (PARTITION BY movie_id)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY run_date DESC, ingest_seq DESC) = 1
