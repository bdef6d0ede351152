WITH c AS (
    SELECT DISTINCT ON (page_id) page_id, url FROM captures
    WHERE status = 200 AND html IS NOT NULL AND html <> '' ORDER BY page_id
),
h AS (
    SELECT page_id, nullif(lower(regexp_extract(regexp_replace(url, '^\s+|\s+$', '', 'g'),
              '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '') AS host
    FROM c
)
SELECT h.page_id, h.host, s.site, s.profile, s.profile IS NOT NULL AS handled
FROM h LEFT JOIN sites s ON s.host = h.host
