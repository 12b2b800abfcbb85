WITH genres AS (
    SELECT movie_id, list_sort(list_distinct(list(name))) AS genres
    FROM table_movie_genre JOIN table_genre USING (genre_id) GROUP BY movie_id
), directors AS (
    SELECT movie_id, list_sort(list_distinct(list(name))) AS directors
    FROM table_movie_direction JOIN table_director USING (director_id) GROUP BY movie_id
), casts AS (
    SELECT movie_id, count(DISTINCT actor_id) AS n_actors FROM table_movie_cast GROUP BY movie_id
), figures AS (
    SELECT movie_id, count(*) AS n_reviews, count(rating) AS n_rated, avg(rating) AS avg_rating,
           min("date") AS first_review, max("date") AS last_review
    FROM table_review GROUP BY movie_id
)
SELECT movie_id, title, release_date, vote_average, coalesce(g.genres, []) AS genres,
       coalesce(d.directors, []) AS directors, coalesce(n_actors, 0) AS n_actors, coalesce(n_reviews, 0) AS n_reviews,
       coalesce(n_rated, 0) AS n_rated, avg_rating, first_review, last_review
FROM table_movie
LEFT JOIN genres g USING (movie_id)
LEFT JOIN directors d USING (movie_id)
LEFT JOIN casts USING (movie_id)
LEFT JOIN figures USING (movie_id)
