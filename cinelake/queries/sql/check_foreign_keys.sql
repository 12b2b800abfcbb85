WITH orphans (child_table, key_column, missing_id) AS (
    SELECT 'movie_genre', 'movie_id', movie_id FROM table_movie_genre ANTI JOIN table_movie USING (movie_id)
    UNION ALL SELECT 'movie_genre', 'genre_id', genre_id FROM table_movie_genre ANTI JOIN table_genre USING (genre_id)
    UNION ALL SELECT 'movie_cast', 'movie_id', movie_id FROM table_movie_cast ANTI JOIN table_movie USING (movie_id)
    UNION ALL SELECT 'movie_cast', 'actor_id', actor_id FROM table_movie_cast ANTI JOIN table_actor USING (actor_id)
    UNION ALL SELECT 'movie_direction', 'movie_id', movie_id
              FROM table_movie_direction ANTI JOIN table_movie USING (movie_id)
    UNION ALL SELECT 'movie_direction', 'director_id', director_id
              FROM table_movie_direction ANTI JOIN table_director USING (director_id)
    UNION ALL SELECT 'review', 'movie_id', movie_id FROM table_review ANTI JOIN table_movie USING (movie_id)
)
SELECT *, count(*) AS n_rows FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
