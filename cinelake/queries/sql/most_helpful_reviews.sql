SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY helpful DESC, not_helpful NULLS LAST, ingest_seq, pos))::INT
           AS place,
       author, "date", rating, review_summary, helpful, not_helpful
FROM latest_review_versions
WHERE helpful > 0
QUALIFY place <= 3
