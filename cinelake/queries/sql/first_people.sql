-- Each actor's and each director's first document, typed.
SELECT collection, id, name,
       CASE gender WHEN 0 THEN 'Not set / not specified' WHEN 1 THEN 'Female' WHEN 2 THEN 'Male'
                   WHEN 3 THEN 'Non-binary' ELSE gender::VARCHAR END AS gender,
       CASE WHEN regexp_full_match(birthday, '\d{4}-\d\d-\d\d') AND birthday >= '0001'
            THEN try_cast(birthday AS DATE) END AS birthday,
       CASE WHEN regexp_full_match(deathday, '\d{4}-\d\d-\d\d') AND deathday >= '0001'
            THEN try_cast(deathday AS DATE) END AS deathday,
       popularity, place_of_birth
FROM (
    SELECT 'actor_details' AS collection, * FROM actor_details
    UNION ALL SELECT 'director_details', * FROM director_details
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collection, id ORDER BY ingest_seq) = 1
