WITH r AS (
    SELECT response_id, body,
        regexp_extract(endpoint, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) AS path
    FROM api_responses
    WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
)
SELECT response_id, CAST(g.i AS INTEGER) AS pos, regexp_extract(path, '/([^/]*)/repos$', 1) AS "user",
       json_extract_string(body, '$[' || (g.i - 1) || '].name') AS name
FROM r, LATERAL (SELECT unnest(generate_series(1, CAST(json_array_length(body) AS BIGINT))) AS i) g
WHERE path LIKE '%/repos'
