SELECT run_date, request_key AS imdb_id,
       nullif((body ->> '$.movie_results[0].id')::BIGINT, 0) AS tmdb_id,
       coalesce(json_array_length(body, '$.movie_results'), 0)::INT AS n_results
FROM api_answers
WHERE endpoint = 'find' AND request_key IS NOT NULL
