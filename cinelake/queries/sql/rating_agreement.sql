SELECT genre_id, name AS genre_name, count(*) AS n_movies, avg(review_mean) AS avg_review_mean,
       avg(vote_average) AS avg_vote, avg(abs(review_mean - vote_average)) AS mean_abs_gap,
       CASE WHEN count(DISTINCT review_mean) > 1 AND count(DISTINCT vote_average) > 1
            THEN corr(review_mean, vote_average) END AS correlation
FROM (SELECT movie_id, avg(rating) AS review_mean FROM table_review WHERE rating IS NOT NULL GROUP BY movie_id)
JOIN table_movie USING (movie_id)
JOIN table_movie_genre USING (movie_id)
JOIN table_genre USING (genre_id)
WHERE vote_average IS NOT NULL AND vote_count > 0
GROUP BY genre_id, name
