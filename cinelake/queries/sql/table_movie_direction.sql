SELECT DISTINCT id AS director_id, nullif(known_for_department, '') AS known_for_department,
       movie_tmdb_id AS movie_id
FROM movie_director_credits
