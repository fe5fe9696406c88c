WITH trial AS (
    SELECT release_id, page_view_id, p.browser_version IS NOT DISTINCT FROM r.browser_version AS is_new,
        [e.component.type FOR e IN component_events IF e.action = 'VIEW' AND e.component.type IS NOT NULL] AS types
    FROM pageview p
    JOIN app_releases r ON received_at >= released_at AND received_at < released_at + INTERVAL 168 HOUR
    WHERE page_view_id IS NOT NULL AND contains(device_type, upper(platform_id))
), sides AS (
    SELECT release_id,
        count(DISTINCT page_view_id) FILTER (is_new) AS new_pageviews,
        count(DISTINCT page_view_id) FILTER (NOT is_new) AS old_pageviews
    FROM trial
    GROUP BY release_id
), viewed AS (
    SELECT release_id, component_type,
        count(DISTINCT page_view_id) FILTER (is_new) AS new_views,
        count(DISTINCT page_view_id) FILTER (NOT is_new) AS old_views
    FROM (SELECT *, unnest(types) AS component_type FROM trial)
    GROUP BY release_id, component_type
)
SELECT release_id, component_type, new_pageviews, new_views, old_pageviews, old_views,
    (new_views / nullif(new_pageviews, 0)) / (nullif(old_views, 0) / old_pageviews) AS rate_ratio,
    rate_ratio IS NOT NULL AND 2 * new_views * old_pageviews < old_views * new_pageviews AS regressed
FROM viewed
JOIN sides USING (release_id)
