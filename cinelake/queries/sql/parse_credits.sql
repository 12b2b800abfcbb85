WITH lists AS (
    SELECT run_date, try_cast(request_key AS BIGINT) AS movie_tmdb_id, unnest(['cast', 'director']) AS kind,
           unnest([body -> '$.cast[*]', body -> '$.crew[*]']) AS people
    FROM api_answers
    WHERE endpoint = 'credits' AND regexp_full_match(request_key, '[1-9][0-9]*')
), entries AS (
    SELECT run_date, movie_tmdb_id, kind, unnest(people) AS person, (generate_subscripts(people, 1) - 1)::INT AS pos
    FROM lists
)
SELECT run_date, movie_tmdb_id, kind, pos, (person ->> 'id')::BIGINT AS person_id,
       CASE WHEN kind = 'cast' THEN person ->> 'character' END AS "character",
       CASE WHEN kind = 'cast' THEN (person ->> 'order')::INT END AS order_num,
       person ->> 'known_for_department' AS known_for_department
FROM entries
WHERE movie_tmdb_id IS NOT NULL
  AND CASE WHEN kind = 'cast' THEN json_type(person) = 'OBJECT' ELSE (person ->> 'job') = 'Director' END
