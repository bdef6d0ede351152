WITH r AS (
    SELECT response_id, body,
        regexp_extract(endpoint, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) AS path
    FROM api_responses
    WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_extract(body, '$.error') IS NULL AND coalesce(json_type(body, '$.response') = 'ARRAY', false)
),
p AS (
    SELECT response_id, g.i AS pos, json_extract(body, '$.response[' || (g.i - 1) || ']') AS e
    FROM r, LATERAL (SELECT unnest(generate_series(1, CAST(json_array_length(body, '$.response') AS BIGINT))) AS i) g
    WHERE path LIKE '%/users.get'
)
SELECT response_id, CAST(pos AS INTEGER) AS pos,
    CAST(json_extract(e, '$.id') AS BIGINT) AS id,
    json_extract_string(e, '$.first_name') AS first_name,
    json_extract_string(e, '$.last_name') AS last_name,
    CAST(json_extract(e, '$.can_access_closed') AS BOOLEAN) AS can_access_closed,
    CAST(json_extract(e, '$.is_closed') AS BOOLEAN) AS is_closed,
    json_extract_string(e, '$.bdate') AS bdate
FROM p
