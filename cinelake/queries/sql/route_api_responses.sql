SELECT r.run_date, r.endpoint, r.request_key,
       CASE WHEN answer_seq IS NOT NULL THEN 'ok'
            WHEN last_status = 404 THEN 'not_found'
            WHEN last_status IN (429, 500, 503) THEN 'retry'
            ELSE 'error' END AS outcome,
       answer_seq, n_responses, last_status
FROM (
    SELECT run_date, endpoint, request_key, count(DISTINCT ingest_seq) AS n_responses,
           last(http_status ORDER BY ingest_seq) AS last_status
    FROM api_responses
    GROUP BY run_date, endpoint, request_key
) r
LEFT JOIN api_answers a
    ON a.run_date = r.run_date AND a.endpoint = r.endpoint AND a.request_key IS NOT DISTINCT FROM r.request_key
