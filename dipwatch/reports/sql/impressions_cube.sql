SELECT component_type, grouping(received_date, device_type, country_code)::INT AS rolled_up,
    received_date, device_type, country_code,
    count(DISTINCT page_view_id) AS impressions, count(DISTINCT browser_id) AS browsers
FROM $views
GROUP BY component_type, CUBE (received_date, device_type, country_code)
