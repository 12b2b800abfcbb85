SELECT run_date, request_key, unnest(from_json(body, '{
    "id": "BIGINT", "name": "VARCHAR", "gender": "INT", "birthday": "VARCHAR", "deathday": "VARCHAR",
    "popularity": "DOUBLE", "place_of_birth": "VARCHAR"}'))
FROM api_answers
WHERE endpoint = 'person' AND request_key IS NOT NULL
