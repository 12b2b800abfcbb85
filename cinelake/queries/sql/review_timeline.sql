SELECT movie_id, "date", ("date" - release_date)::INT AS days_since_release,
       count(*) OVER (by_day RANGE CURRENT ROW) AS n_reviews,
       count(*) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS n_last_7_days,
       count(*) OVER by_day AS n_to_date, avg(rating) OVER by_day AS rating_to_date
FROM table_review
LEFT JOIN table_movie USING (movie_id)
WHERE "date" IS NOT NULL
WINDOW by_day AS (PARTITION BY movie_id ORDER BY "date")
QUALIFY row_number() OVER (PARTITION BY movie_id, "date") = 1
