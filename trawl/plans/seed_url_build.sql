WITH s AS (
    SELECT DISTINCT site, keyword FROM seed_urls WHERE keyword IS NOT NULL
),
q AS (
    -- form encoding: space as '+'
    SELECT site, keyword, replace(url_encode(keyword), '%20', '+') AS q FROM s
)
SELECT site, keyword,
    CASE site
        WHEN 'jobs_a' THEN 'https://rabota-sever.example/search/vacancy?text=' || q || '&area=2'
        WHEN 'jobs_b' THEN 'https://trud-yug.example/vacancy/search/?keywords=' || q
        WHEN 'shop' THEN 'https://stroy-dom.example/search/?q=' || q
        WHEN 'ads' THEN 'https://doska-obyavleniy.example/sankt-peterburg?q=' || q
    END AS url
FROM q
