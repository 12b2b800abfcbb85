WITH films AS (
    SELECT movie_id, release_date + ((12 - isodow(release_date)) % 7)::INT AS week_end
    FROM table_movie WHERE release_date IS NOT NULL
)
SELECT week_end - 6 AS week_start, week_end, count(DISTINCT f.movie_id) AS n_movies,
       count(*) FILTER ("date" <= week_end) AS n_in_time,
       count(*) FILTER ("date" BETWEEN week_end + 1 AND week_end + 7) AS n_next_week,
       count(*) FILTER ("date" > week_end + 7) AS n_later,
       count(r.movie_id) FILTER ("date" IS NULL) AS n_undated
FROM films f
LEFT JOIN table_review r ON r.movie_id = f.movie_id
GROUP BY week_end
