WITH u AS (
    SELECT DISTINCT url FROM media_fetches
),
p AS (
    SELECT url,
        CASE WHEN regexp_extract(url, '/([0-9]+)', 1) <> ''
             THEN regexp_extract(url, '/([0-9]+)', 1) || '/' || regexp_extract(url, '([^/]*)$', 1) END AS grouped_path,
        'full/' || sha1(url) || '.jpg' AS default_path
    FROM u
)
SELECT url, grouped_path, default_path, coalesce(grouped_path, default_path) AS path FROM p
