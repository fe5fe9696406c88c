SELECT monitor_id, received_date, browser_version, page_view_id,
    count(*) AS records, min(received_at) AS first_received_at
FROM $matched
WHERE page_view_id IS NOT NULL
GROUP BY ALL
