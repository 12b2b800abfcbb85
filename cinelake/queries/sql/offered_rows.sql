-- One row per row of the eight tables: its first column, its null cells, the parents it names,
-- and whether its own text is too long for a table without a key.
WITH cells AS (
    SELECT 'genre' AS table_name, genre_id AS key, list_value(*COLUMNS('^is_null_')) AS nulls
    FROM (SELECT genre_id, COLUMNS(*) IS NULL AS "is_null_\0" FROM table_genre)
    UNION ALL BY NAME
    SELECT 'movie' AS table_name, movie_id AS key, list_value(*COLUMNS('^is_null_')) AS nulls
    FROM (SELECT movie_id, COLUMNS(*) IS NULL AS "is_null_\0" FROM table_movie)
    UNION ALL BY NAME
    SELECT 'actor' AS table_name, actor_id AS key, list_value(*COLUMNS('^is_null_')) AS nulls
    FROM (SELECT actor_id, COLUMNS(*) IS NULL AS "is_null_\0" FROM table_actor)
    UNION ALL BY NAME
    SELECT 'director' AS table_name, director_id AS key, list_value(*COLUMNS('^is_null_')) AS nulls
    FROM (SELECT director_id, COLUMNS(*) IS NULL AS "is_null_\0" FROM table_director)
    UNION ALL BY NAME
    SELECT 'movie_genre' AS table_name, movie_id AS key, list_value(*COLUMNS('^is_null_')) AS nulls,
           movie_id AS film, 'genre' AS other_table, genre_id AS other
    FROM (SELECT *, COLUMNS(*) IS NULL AS "is_null_\0" FROM table_movie_genre)
    UNION ALL BY NAME
    SELECT 'movie_cast' AS table_name, actor_id AS key, list_value(*COLUMNS('^is_null_')) AS nulls,
           movie_id AS film, 'actor' AS other_table, actor_id AS other, length("character") > 255 AS too_long
    FROM (SELECT *, COLUMNS(*) IS NULL AS "is_null_\0" FROM table_movie_cast)
    UNION ALL BY NAME
    SELECT 'movie_direction' AS table_name, director_id AS key, list_value(*COLUMNS('^is_null_')) AS nulls,
           movie_id AS film, 'director' AS other_table, director_id AS other,
           length(known_for_department) > 20 AS too_long
    FROM (SELECT *, COLUMNS(*) IS NULL AS "is_null_\0" FROM table_movie_direction)
    UNION ALL BY NAME
    SELECT 'review' AS table_name, movie_id AS key, list_value(*COLUMNS('^is_null_')) AS nulls,
           movie_id AS film, length(author) > 100 AS too_long
    FROM (SELECT *, COLUMNS(*) IS NULL AS "is_null_\0" FROM table_review)
)
SELECT * EXCLUDE (nulls), list_sum(nulls::INT[]) AS n_nulls FROM cells
