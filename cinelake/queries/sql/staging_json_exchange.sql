SELECT ingest_seq, run_date, imdb_id, len(reviews)::INT AS n_entries,
       coalesce(list_count([entry.review_text FOR entry IN reviews]), 0)::INT AS n_texts,
       coalesce(list_sum([length(entry.review_text) FOR entry IN reviews]), 0)::BIGINT AS text_chars
FROM movie_reviews
