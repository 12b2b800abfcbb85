WITH vocabulary AS (
    SELECT aspect, unnest(words) AS word
    FROM (VALUES ('acting', ['acting', 'cast', 'performance', 'actor', 'actress']),
                 ('story', ['plot', 'story', 'script', 'ending', 'dialogue']),
                 ('visuals', ['cinematography', 'lighting', 'effects', 'camera', 'visuals']),
                 ('sound', ['music', 'score', 'soundtrack', 'sound']),
                 ('direction', ['direction', 'director', 'pacing', 'editing'])) AS listed (aspect, words)
), mentions AS (
    SELECT ingest_seq, pos, movie_id, rating, aspect, count(*) AS n
    FROM review_words JOIN vocabulary USING (word) GROUP BY ALL
)
SELECT movie_id, aspect, sum(n)::BIGINT AS n_mentions, count(*) AS n_reviews, avg(rating) AS avg_rating,
       count(*) / max(n_all) AS review_share
FROM mentions
JOIN (SELECT movie_id, count(*) AS n_all FROM latest_review_versions GROUP BY movie_id) USING (movie_id)
GROUP BY movie_id, aspect
