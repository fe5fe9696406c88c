WITH counts AS (
    SELECT
        count(DISTINCT page_view_id) FILTER (
            list_bool_or([e.component.type = 'APP_BANNER' AND e.action = 'VIEW' FOR e IN component_events])
        ) AS banners,
        count(DISTINCT page_view_id) FILTER (
            list_bool_or([contains(t.name, 'signin_gate') AND t.completed FOR t IN ab_tests])
        ) AS gates,
        count(DISTINCT page_view_id) FILTER (path IS NOT NULL) AS paths,
        bool_or(contains(path, '.mp3')) AS has_audio
    FROM pageview
    WHERE received_date = '2024-03-07'
    GROUP BY browser_version
), totals (monitor_name, total) AS (
    SELECT 'banner_views', coalesce(sum(banners), 0) FROM counts
    UNION ALL SELECT 'missing_column', NULL
    UNION ALL SELECT 'strict_path', CASE WHEN bool_or(has_audio) THEN NULL ELSE coalesce(sum(paths), 0) END FROM counts
    UNION ALL SELECT 'gate_tests', coalesce(sum(gates), 0) FROM counts
)
-- The wording of error_text is Spark's own, so it is left out here.
SELECT monitor_name, CASE WHEN total IS NULL THEN 'FAILED' ELSE 'SUCCEEDED' END AS run_state, total::BIGINT AS total
FROM totals
