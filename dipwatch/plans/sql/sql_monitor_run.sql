WITH day_rows AS (
    SELECT * FROM pageview WHERE received_date = '2024-03-07'
), totals (monitor_name, thresholds, actual) AS (
    SELECT 'epic_clickers', [5, 500], count(DISTINCT (browser_version, browser_id))
    FROM (SELECT browser_version, browser_id, unnest(component_events) AS e FROM day_rows)
    WHERE e.component.type = 'APP_EPIC' AND e.action = 'CLICK' AND browser_id IS NOT NULL
    UNION ALL
    SELECT 'released_ios', [100], count(DISTINCT (browser_version, page_view_id))
    FROM day_rows
    WHERE contains(device_type, 'IOS') AND page_view_id IS NOT NULL
        AND browser_version IN (SELECT browser_version FROM app_releases WHERE platform_id = 'ios')
    UNION ALL
    SELECT 'queue_traffic', [20], count(DISTINCT (stage, message_id))
    FROM queue_messages
    WHERE epoch_us(due_at) // 86400000000 = DATE '2024-03-07' - DATE '1970-01-01'
    UNION ALL
    VALUES ('no_rows', [1], 0), ('text_count', [1], NULL)
)
SELECT *, CASE WHEN actual IS NULL THEN 'error' WHEN actual > expected THEN 'passed' ELSE 'check_failed' END AS outcome
FROM (
    SELECT monitor_name, generate_subscripts(thresholds, 1)::INT AS check_no, actual,
        unnest(thresholds)::BIGINT AS expected
    FROM totals
)
