WITH tested AS (
    SELECT monitor_id, received_date,
        contains(device_type, device_text) AS on_device,
        skip_text IS NULL OR NOT contains(path, skip_text) AS on_path,
        list_bool_or([contains(t.name, test_text) FOR t IN ab_tests])
            AND list_bool_or([t.completed = test_completed FOR t IN ab_tests])
        OR list_bool_or([e.component.type = component_type FOR e IN component_events])
            AND list_bool_or([e.action = component_action FOR e IN component_events]) AS loose,
        $one_element_fits AS fits
    FROM (SELECT *, unnest((SELECT list(monitor_id) FROM monitors)) AS monitor_id FROM pageview)
    JOIN monitors USING (monitor_id)
)
SELECT monitor_id, received_date, count(*) AS day_rows,
    count(*) FILTER (on_device) AS device_rows,
    count(*) FILTER (on_device AND on_path) AS path_rows,
    count(*) FILTER (on_device AND on_path AND loose) AS loose_rows,
    count(*) FILTER (on_device AND on_path AND fits) AS matched_rows
FROM tested
GROUP BY monitor_id, received_date
