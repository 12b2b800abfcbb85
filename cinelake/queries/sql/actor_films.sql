SELECT DISTINCT id AS actor_id, movie_tmdb_id AS movie_id FROM movie_actor_credits WHERE id IS NOT NULL
