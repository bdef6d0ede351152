WITH ok AS (
    SELECT url, fetched_at, md5(content) AS checksum, octet_length(content) AS size
    FROM media_fetches WHERE status = 200 AND content IS NOT NULL
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, checksum) AS rn FROM ok
    ) WHERE rn = 1
),
cnt AS (
    SELECT url, count(*) AS attempts, count(*) FILTER (WHERE status <> 200) AS failed FROM media_fetches GROUP BY url
)
SELECT cnt.url, best.fetched_at, best.checksum, best.size, cnt.attempts, cnt.failed
FROM cnt LEFT JOIN best USING (url)
