SELECT check_date AS received_date, count(received_at) AS row_count,
    count(DISTINCT hour(timezone('UTC', received_at)))::INT AS hours_seen,
    row_count - count(page_view_id) AS null_ids,
    row_count - count(browser_version) AS null_versions,
    row_count - count(path) AS null_paths,
    row_count - count(device_type) AS null_devices,
    row_count - count(*) FILTER (len(ab_tests) > 0) AS no_tests,
    row_count - count(*) FILTER (len(component_events) > 0) AS no_events,
    CASE WHEN row_count = 0 THEN 'missing' WHEN hours_seen < 24 THEN 'partial' ELSE 'complete' END AS load_state
FROM $calendar
LEFT JOIN pageview ON pageview.received_date = check_date
GROUP BY check_date
