SELECT received_date, component_type, browser_version, count(DISTINCT page_view_id) AS impressions
FROM $views
GROUP BY ALL
