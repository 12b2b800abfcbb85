WITH directed AS (
    SELECT * FROM (SELECT DISTINCT director_id, movie_id FROM table_movie_direction) JOIN table_movie USING (movie_id)
), films AS (
    SELECT director_id, count(*) AS n_movies, sum(revenue) FILTER (revenue > 0) AS total_revenue,
           min(release_date) AS first_release, max(release_date) AS last_release,
           first(movie_id ORDER BY vote_average DESC, movie_id) FILTER (vote_average IS NOT NULL) AS best_movie_id
    FROM directed GROUP BY director_id
), ratings AS (
    SELECT director_id, count(*) AS n_reviews, avg(rating) AS avg_rating
    FROM directed JOIN table_review USING (movie_id) GROUP BY director_id
)
SELECT director_id, name, coalesce(n_movies, 0) AS n_movies, coalesce(total_revenue, 0) AS total_revenue,
       first_release, last_release, coalesce(n_reviews, 0) AS n_reviews, avg_rating, best_movie_id
FROM table_director
LEFT JOIN films USING (director_id)
LEFT JOIN ratings USING (director_id)
