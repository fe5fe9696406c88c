SELECT received_date, count(*) AS row_count, count(DISTINCT page_view_id) AS pageviews,
    coalesce(sum(len(ab_tests)), 0)::BIGINT AS test_elements,
    coalesce(sum(len(component_events)), 0)::BIGINT AS event_elements,
    count(*) - count(ab_tests) AS null_test_arrays
FROM pageview
GROUP BY received_date
