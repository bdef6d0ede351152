WITH c AS (
    SELECT DISTINCT ON (page_id) page_id, url, attempt, status, fetched_at, html FROM captures ORDER BY page_id
),
n AS (
    SELECT *,
        CASE WHEN regexp_matches(t, '^[A-Za-z][A-Za-z0-9+.\-]*://')
             THEN lower(regexp_extract(t, '^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)', 1))
                  || lower(regexp_extract(t, '^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)', 2))
                  || regexp_extract(t, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(.*)$', 1)
             ELSE t END AS nurl
    FROM (SELECT *, regexp_replace(url, '^\s+|\s+$', '', 'g') AS t FROM c)
),
ok AS (
    SELECT * FROM (
        SELECT nurl, page_id, attempt, fetched_at, html,
               row_number() OVER (PARTITION BY nurl ORDER BY fetched_at, attempt, page_id) AS rn
        FROM n WHERE status = 200
    ) WHERE rn = 1
),
cnt AS (
    SELECT nurl, count(*) AS attempts, count(*) FILTER (WHERE status <> 200) AS failures FROM n GROUP BY nurl
)
SELECT cnt.nurl AS url, ok.page_id, ok.attempt, ok.fetched_at, ok.html, cnt.attempts, cnt.failures
FROM cnt LEFT JOIN ok USING (nurl)
