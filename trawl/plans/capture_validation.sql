WITH c AS (
    SELECT DISTINCT ON (page_id) page_id, url, status, html FROM captures ORDER BY page_id
),
h AS (
    SELECT *,
        lower(regexp_extract(regexp_replace(url, '^\s+|\s+$', '', 'g'), '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) AS scheme,
        lower(regexp_extract(regexp_replace(url, '^\s+|\s+$', '', 'g'),
              '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host
    FROM c
),
r AS (
    SELECT page_id, url, status,
        CASE
            WHEN scheme NOT IN ('http', 'https') OR host = '' THEN 'bad_url'
            WHEN status <> 200 THEN 'status'
            WHEN html IS NULL OR html = '' THEN 'no_body'
            WHEN host NOT IN (SELECT host FROM sites) THEN 'unknown_host'
        END AS reason
    FROM h
)
SELECT page_id, url, status, reason IS NULL AS valid, reason FROM r
