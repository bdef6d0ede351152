WITH c AS (
    SELECT DISTINCT ON (page_id) page_id, url, fetched_at, html FROM captures
    WHERE status = 200 AND html IS NOT NULL AND html <> '' ORDER BY page_id
),
t AS (
    SELECT *, regexp_replace(url, '^\s+|\s+$', '', 'g') AS trimmed FROM c
),
n AS (
    SELECT *,
        CASE WHEN regexp_matches(trimmed, '^[A-Za-z][A-Za-z0-9+.\-]*://')
             THEN lower(regexp_extract(trimmed, '^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)', 1))
                  || lower(regexp_extract(trimmed, '^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)', 2))
                  || regexp_extract(trimmed, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(.*)$', 1)
             ELSE trimmed END AS nurl,
        nullif(lower(regexp_extract(trimmed, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '') AS host
    FROM t
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY nurl ORDER BY fetched_at DESC, page_id DESC) AS rn FROM n
    ) WHERE rn = 1
),
cnt AS (
    SELECT nurl, count(*) AS captures FROM n GROUP BY nurl
)
SELECT best.nurl AS url, best.page_id, best.fetched_at, best.host, s.site, s.profile, best.html, cnt.captures
FROM best JOIN cnt USING (nurl) LEFT JOIN sites s ON s.host = best.host
