-- A skipped record never exceeds the mark, so the mark is the latest edit in all earlier deliveries.
WITH marked AS (
    SELECT *, (SELECT max(updated_at) FROM providers e WHERE e.delivered_on < p.delivered_on) AS mark FROM providers p
)
SELECT * EXCLUDE (mark) REPLACE (utc(updated_at) AS updated_at), utc(mark) AS mark_before
FROM marked
WHERE mark IS NULL OR marked.updated_at > mark
