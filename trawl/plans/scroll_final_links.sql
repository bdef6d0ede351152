WITH s AS (
    SELECT DISTINCT session_id, step, links FROM scroll_snapshots WHERE list_kind = 'growing'
),
l AS (
    SELECT *, lag(len(links)) OVER (PARTITION BY session_id ORDER BY step) AS prev_n FROM s
),
f AS (
    SELECT session_id,
        coalesce(min(CASE WHEN prev_n IS NOT NULL AND len(links) <= prev_n THEN step END), max(step)) AS final_step
    FROM l GROUP BY session_id
)
SELECT s.session_id, CAST(g.i AS INTEGER) AS pos, s.links[g.i] AS link, CAST(f.final_step AS INTEGER) AS final_step
FROM s JOIN f ON s.session_id = f.session_id AND s.step = f.final_step,
     LATERAL (SELECT unnest(generate_series(1, len(s.links))) AS i) g
