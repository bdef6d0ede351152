WITH s AS (
    SELECT DISTINCT session_id, step, links FROM scroll_snapshots WHERE list_kind = 'window'
),
l AS (
    SELECT *, lag(links) OVER (PARTITION BY session_id ORDER BY step) AS prev FROM s
),
stop AS (
    SELECT session_id, coalesce(min(CASE WHEN links = prev THEN step END), max(step)) AS stop_step
    FROM l GROUP BY session_id
),
e AS (
    SELECT s.session_id, unnest(s.links) AS link
    FROM s JOIN stop USING (session_id) WHERE s.step <= stop.stop_step
)
SELECT DISTINCT session_id, link FROM e WHERE link IS NOT NULL
