WITH dates (collection, ingest_seq, field, content) AS (
    SELECT 'movie_details', ingest_seq, 'release_date', release_date FROM movie_details
    UNION ALL SELECT 'actor_details', ingest_seq, 'birthday', birthday FROM actor_details
    UNION ALL SELECT 'actor_details', ingest_seq, 'deathday', deathday FROM actor_details
    UNION ALL SELECT 'director_details', ingest_seq, 'birthday', birthday FROM director_details
    UNION ALL SELECT 'director_details', ingest_seq, 'deathday', deathday FROM director_details
), texts (collection, ingest_seq, pos, field, content, max_length) AS (
    SELECT 'movie_genres', ingest_seq, 0, 'name', name, 20 FROM movie_genres
    UNION ALL SELECT 'movie_details', ingest_seq, 0, 'status', status, 50 FROM movie_details
    UNION ALL SELECT 'actor_details', ingest_seq, 0, 'name', name, 100 FROM actor_details
    UNION ALL SELECT 'director_details', ingest_seq, 0, 'name', name, 100 FROM director_details
    UNION ALL SELECT 'movie_actor_credits', ingest_seq, 0, 'character_name', character_name, 255
              FROM movie_actor_credits
    UNION ALL SELECT 'movie_director_credits', ingest_seq, 0, 'known_for_department', known_for_department, 20
              FROM movie_director_credits
    UNION ALL SELECT 'movie_reviews', ingest_seq, pos, 'author', author, 100 FROM review_entries
)
SELECT collection, ingest_seq, 0 AS pos, field, 'bad_date' AS reason, content AS bad_value
FROM dates
WHERE content != ''
  AND NOT (regexp_full_match(content, '\d{4}-\d\d-\d\d') AND content >= '0001'
           AND try_cast(content AS DATE) IS NOT NULL)
UNION ALL
SELECT collection, ingest_seq, pos, field, 'too_long', content FROM texts WHERE length(content) > max_length
