SELECT ingest_seq, pos, movie_id, review_summary, review_text, rating_value AS rating, author, "date",
       helpful::DOUBLE AS helpful, not_helpful::DOUBLE AS not_helpful
FROM review_entries
JOIN review_id_map USING (imdb_id)
