WITH signals AS (
    SELECT *, 'test' AS kind, unnest([t.name FOR t IN ab_tests]) AS signal_name FROM $platform_rows
    UNION ALL
    SELECT *, 'component', unnest([e.component.type FOR e IN component_events]) FROM $platform_rows
), seen AS (
    SELECT platform_id, kind, signal_name, count(DISTINCT page_view_id) AS pageviews,
        min(received_date) AS first_date, max(received_date) AS last_date
    FROM signals
    WHERE signal_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM monitors m
    WHERE m.platform_id = seen.platform_id
        AND CASE kind WHEN 'test' THEN contains(signal_name, test_text) ELSE signal_name = component_type END
) AS watchers
FROM seen
