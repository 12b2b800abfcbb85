WITH doomed (table_name, key) AS (
    SELECT 'movie', movie_id FROM table_movie WHERE status = 'Canceled'
    UNION ALL SELECT 'genre', genre_id FROM table_genre WHERE name IS NULL
    UNION ALL SELECT 'actor', actor_id FROM table_actor WHERE name IS NULL
    UNION ALL SELECT 'director', director_id FROM table_director WHERE name IS NULL
), loaded AS (
    SELECT o.table_name, coalesce(own.key, f.key, p.key) IS NOT NULL AS deleted
    FROM decided_rows o
    LEFT JOIN doomed own ON own.table_name = o.table_name AND own.key = o.key
    LEFT JOIN doomed f ON f.table_name = 'movie' AND f.key = o.film
    LEFT JOIN doomed p ON p.table_name = o.other_table AND p.key = o.other
    WHERE decision = 'loaded'
)
SELECT table_name, count(deleted) AS n_before, count(*) FILTER (deleted) AS n_deleted,
       count(*) FILTER (NOT deleted) AS n_after
FROM warehouse_tables
LEFT JOIN loaded USING (table_name)
GROUP BY table_name
