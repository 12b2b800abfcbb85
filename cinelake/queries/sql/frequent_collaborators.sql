WITH careers AS (
    SELECT 'actor' AS job, actor_id AS id, movie_id, count(*) OVER (PARTITION BY actor_id) AS n_films FROM actor_films
    UNION ALL
    SELECT 'director', id, movie_tmdb_id, count(*) OVER (PARTITION BY id)
    FROM (SELECT DISTINCT id, movie_tmdb_id FROM movie_director_credits WHERE id IS NOT NULL)
)
SELECT a.job || '_actor' AS kind, a.id AS person_a, b.id AS person_b, count(*) AS n_movies,
       count(*) / (a.n_films + b.n_films - count(*)) AS overlap
FROM careers a
JOIN careers b ON b.movie_id = a.movie_id AND b.job = 'actor'
WHERE a.id < b.id OR (a.job = 'director' AND a.id > b.id)
GROUP BY a.job, a.id, b.id, a.n_films, b.n_films
HAVING count(*) >= 2
