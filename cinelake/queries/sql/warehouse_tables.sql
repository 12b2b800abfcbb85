SELECT unnest(['genre', 'movie', 'movie_genre', 'actor', 'director', 'movie_cast', 'movie_direction', 'review'])
       AS table_name
