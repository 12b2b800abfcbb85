-- Every staged version of a film, cleaned and typed.
SELECT ingest_seq, run_date, id AS movie_id, nullif(title, '') AS title, budget, nullif(homepage, '') AS homepage,
       nullif(overview, '') AS overview, CASE WHEN NOT isnan(popularity) THEN popularity END AS popularity,
       'https://image.tmdb.org/t/p/w500' || nullif(poster_path, '') AS poster_path,
       CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date >= '0001'
            THEN try_cast(release_date AS DATE) END AS release_date,
       revenue::DOUBLE AS revenue, runtime, nullif(status, '') AS status, nullif(tagline, '') AS tagline,
       CASE WHEN NOT isnan(vote_average) THEN vote_average END AS vote_average, vote_count::DOUBLE AS vote_count
FROM movie_details
WHERE id IS NOT NULL
