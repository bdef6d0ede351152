WITH r AS (
    SELECT response_id, endpoint, status, body,
        regexp_extract(endpoint, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) AS path
    FROM api_responses
),
c AS (
    SELECT response_id, endpoint,
        CASE
            WHEN status <> 200 THEN 'status'
            WHEN body IS NULL OR body = '' THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) = 'OBJECT' AND json_extract(body, '$.error') IS NOT NULL THEN 'api_error'
            WHEN NOT (
                (path LIKE '%/repos' AND json_type(body) = 'ARRAY')
                OR (path LIKE '%/users.get' AND json_type(body) = 'OBJECT'
                    AND coalesce(json_type(body, '$.response') = 'ARRAY', false))
            ) THEN 'unexpected_shape'
        END AS reason
    FROM r
)
SELECT response_id, endpoint, reason IS NULL AS valid, reason FROM c
