SELECT person_id, min(c.run_date) AS first_run, first(name ORDER BY c.run_date) AS name,
       first(gender ORDER BY c.run_date) AS gender, first(birthday ORDER BY c.run_date) AS birthday,
       first(popularity ORDER BY c.run_date) AS popularity, count(DISTINCT movie_tmdb_id) AS n_movies
FROM parse_credits c
JOIN parse_people p ON p.run_date = c.run_date AND p.request_key = c.person_id::VARCHAR
WHERE kind = 'cast' AND known_for_department = 'Acting'
GROUP BY person_id
