SELECT time_bucket(INTERVAL 15 MINUTE, event_at) - to_minutes(head_start) AS period_start, component_type,
    count(DISTINCT page_view_id) AS impressions
FROM (SELECT *, unnest([0, 15, 30, 45]) AS head_start FROM $views)
WHERE page_view_id IS NOT NULL AND event_at BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 5 MINUTE
GROUP BY ALL
