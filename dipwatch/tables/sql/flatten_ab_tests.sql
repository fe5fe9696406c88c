SELECT page_view_id, received_date, browser_version, device_type, element_no,
    test.name AS test_name, test.variant AS variant, test.completed AS completed
FROM (SELECT *, generate_subscripts(ab_tests, 1)::INT AS element_no, unnest(ab_tests) AS test FROM pageview)
