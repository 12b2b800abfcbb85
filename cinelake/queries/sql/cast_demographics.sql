SELECT year(release_date)::INT AS release_year, gender, count(*) AS n_appearances,
       count(DISTINCT actor_id) AS n_actors, count(*) FILTER (is_lead) AS n_leads,
       count(*) / sum(count(*)) OVER (PARTITION BY release_year) AS year_share,
       median((release_date - birthday)::DOUBLE / 365.25) FILTER (birthday <= release_date) AS median_age
FROM (SELECT movie_id, actor_id, bool_or(order_num = 0) AS is_lead FROM table_movie_cast GROUP BY ALL)
JOIN table_actor USING (actor_id)
JOIN table_movie USING (movie_id)
WHERE release_date IS NOT NULL
GROUP BY release_year, gender
