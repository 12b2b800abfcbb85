SELECT * EXCLUDE (genres), [genre.id FOR genre IN genres] AS genre_ids
FROM (
    SELECT run_date, request_key, unnest(from_json(body, '{
        "id": "BIGINT", "imdb_id": "VARCHAR", "title": "VARCHAR", "budget": "BIGINT", "homepage": "VARCHAR",
        "overview": "VARCHAR", "popularity": "DOUBLE", "poster_path": "VARCHAR", "release_date": "VARCHAR",
        "revenue": "BIGINT", "runtime": "INT", "status": "VARCHAR", "tagline": "VARCHAR",
        "vote_average": "DOUBLE", "vote_count": "BIGINT", "genres": [{"id": "BIGINT"}]}'))
    FROM api_answers
    WHERE endpoint = 'movie' AND request_key IS NOT NULL
)
