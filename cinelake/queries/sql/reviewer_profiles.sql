SELECT author, count(*) AS n_reviews, count(DISTINCT movie_id) AS n_movies, min("date") AS first_review,
       max("date") AS last_review, avg(rating) AS avg_rating,
       avg(film_mean) FILTER (rating IS NOT NULL) AS avg_film_rating,
       sum(coalesce(helpful, 0)) / nullif(sum(coalesce(helpful, 0) + coalesce(not_helpful, 0)), 0) AS helpful_share
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS film_mean FROM latest_review_versions)
WHERE author NOT IN ('', 'Unknown Author')
GROUP BY author
