-- Every word of every current review, lower-cased.
SELECT ingest_seq, pos, movie_id, rating, lower(unnest(regexp_extract_all(review_text, '\p{L}+'))) AS word
FROM latest_review_versions
WHERE review_text != 'No content'
