WITH stories AS (
    -- What happened to one component type in one row, as a word with a letter per action.
    SELECT received_date, page_view_id, component_type, array_to_string([
        CASE e.action WHEN 'INSERT' THEN 'I' WHEN 'VIEW' THEN 'V' WHEN 'CLICK' THEN 'C' ELSE '-' END
        FOR e IN component_events IF e.component.type = component_type
    ], '') AS story
    FROM (SELECT *, unnest(list_distinct([e.component.type FOR e IN component_events])) AS component_type FROM pageview)
    WHERE page_view_id IS NOT NULL
)
SELECT received_date, component_type,
    count(DISTINCT page_view_id) FILTER (story LIKE '%I%') AS inserted,
    count(DISTINCT page_view_id) FILTER (story LIKE '%I%V%') AS viewed,
    count(DISTINCT page_view_id) FILTER (story LIKE '%I%V%C%') AS clicked,
    count(DISTINCT page_view_id) FILTER (regexp_matches(story, '^[^I]*V')) AS viewed_uninserted
FROM stories
GROUP BY received_date, component_type
