WITH careers AS (
    SELECT genre_id, actor_id, count(DISTINCT movie_id) AS n_movies,
           count(DISTINCT movie_id) FILTER (order_num = 0) AS n_leads
    FROM table_movie_genre JOIN table_movie_cast USING (movie_id) GROUP BY ALL
)
SELECT genre_id, (row_number() OVER (PARTITION BY genre_id ORDER BY n_movies DESC, actor_id))::INT AS place,
       g.name AS genre_name, actor_id, a.name AS actor_name, n_movies, n_leads
FROM careers
JOIN table_genre g USING (genre_id)
JOIN table_actor a USING (actor_id)
QUALIFY place <= 10
