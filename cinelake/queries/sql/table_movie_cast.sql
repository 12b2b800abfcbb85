SELECT DISTINCT id AS actor_id, nullif(character_name, '') AS "character", cast_order AS order_num,
       movie_tmdb_id AS movie_id
FROM movie_actor_credits
