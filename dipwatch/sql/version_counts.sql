SELECT monitor_id, received_date AS check_date, browser_version, count(DISTINCT page_view_id) AS impressions
FROM $matched
GROUP BY ALL
