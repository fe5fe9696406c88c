WITH RECURSIVE nodes AS (
    SELECT page_view_id, min(path) AS path, min(previous_page_view_id) AS parent, bool_or($shows_epic) AS counted
    FROM pageview
    WHERE page_view_id IS NOT NULL
    GROUP BY page_view_id
), reached AS (
    SELECT page_view_id, path AS entry_path, 0::BIGINT AS steps
    FROM nodes ANTI JOIN nodes parents ON nodes.parent = parents.page_view_id
    UNION ALL
    SELECT nodes.page_view_id, entry_path, steps + 1 FROM reached JOIN nodes ON parent = reached.page_view_id
)
SELECT steps IS NULL AS looped, entry_path, count(*) AS impressions, max(steps) AS max_steps, avg(steps) AS mean_steps
FROM nodes
LEFT JOIN reached USING (page_view_id)
WHERE counted
GROUP BY ALL
