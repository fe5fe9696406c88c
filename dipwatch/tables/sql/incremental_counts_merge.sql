SELECT timezone('UTC', event_at)::DATE AS event_date, component_type, browser_version,
    count(DISTINCT page_view_id) AS impressions, max(received_date) AS last_received_date
FROM $views
WHERE event_at IS NOT NULL AND page_view_id IS NOT NULL
GROUP BY ALL
