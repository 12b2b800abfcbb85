-- Every non-null entry of a staged review document, raw, with its rating and date also typed.
SELECT ingest_seq, imdb_id, pos, entry.*,
       CASE WHEN regexp_full_match(entry.rating, '[+-]?\d+(\.\d+)?')
            THEN try_cast(entry.rating AS DOUBLE) END AS rating_value,
       CASE WHEN regexp_full_match(entry.review_date, '\d{4}-\d\d-\d\d') AND entry.review_date >= '0001'
            THEN try_cast(entry.review_date AS DATE) END AS "date"
FROM (
    SELECT ingest_seq, imdb_id, unnest(reviews) AS entry, (generate_subscripts(reviews, 1) - 1)::INT AS pos
    FROM movie_reviews
)
WHERE entry IS NOT NULL
