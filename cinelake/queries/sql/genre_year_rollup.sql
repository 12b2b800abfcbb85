WITH films AS (
    SELECT *, year(release_date)::INT AS release_year FROM table_movie
), linked AS (
    SELECT movie_id, genre_id, release_year
    FROM films LEFT JOIN (SELECT * FROM table_movie_genre JOIN table_genre USING (genre_id)) USING (movie_id)
), members (grain, genre_id, release_year, movie_id) AS (
    SELECT 'genre_year', genre_id, release_year, movie_id FROM linked
    UNION ALL SELECT 'genre', genre_id, NULL, movie_id FROM linked
    UNION ALL SELECT 'year', NULL, release_year, movie_id FROM films
    UNION ALL SELECT 'all', NULL, NULL, movie_id FROM films
)
SELECT grain, genre_id, release_year, name AS genre_name, count(*) AS n_movies,
       coalesce(sum(budget) FILTER (budget > 0), 0)::BIGINT AS total_budget,
       coalesce(sum(revenue) FILTER (revenue > 0), 0) AS total_revenue,
       avg(vote_average) FILTER (vote_count > 0) AS avg_vote
FROM members
JOIN table_movie USING (movie_id)
LEFT JOIN table_genre USING (genre_id)
GROUP BY ALL
