SELECT year(release_date)::INT AS release_year,
       (row_number() OVER (same_year ORDER BY revenue DESC, movie_id))::INT AS place,
       movie_id, title, budget, revenue, CASE WHEN budget > 0 THEN revenue / budget END AS return_ratio,
       revenue / sum(revenue) OVER same_year AS year_share
FROM table_movie
WHERE release_date IS NOT NULL AND revenue > 0
WINDOW same_year AS (PARTITION BY year(release_date))
QUALIFY place <= 10
