-- Each request's first response with status 200 and a JSON object as its body.
SELECT run_date, endpoint, request_key, min(ingest_seq) AS answer_seq, arg_min(body, ingest_seq) AS body
FROM api_responses
WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
GROUP BY run_date, endpoint, request_key
