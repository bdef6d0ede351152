WITH ok AS (
    SELECT url, fetched_at, content, md5(content) AS checksum, octet_length(content) AS size
    FROM media_fetches WHERE status = 200 AND content IS NOT NULL
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, checksum) AS rn FROM ok
    ) WHERE rn = 1
),
p AS (
    SELECT url, checksum, size, content,
        CASE WHEN regexp_extract(url, '/([0-9]+)', 1) <> ''
             THEN regexp_extract(url, '/([0-9]+)', 1) || '/' || regexp_extract(url, '([^/]*)$', 1)
             ELSE 'full/' || sha1(url) || '.jpg' END AS path
    FROM best
)
SELECT url, path, split_part(path, '/', 1) AS folder, checksum, size, content FROM p
