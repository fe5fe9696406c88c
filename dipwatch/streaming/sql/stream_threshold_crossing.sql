WITH impressions AS (
    SELECT monitor_id, received_date, min(received_at) AS arrival
    FROM $matched
    WHERE page_view_id IS NOT NULL
    GROUP BY monitor_id, received_date, browser_version, page_view_id
)
SELECT monitor_id, received_date, check_no, expected, len(arrivals) AS total, arrivals[expected + 1] AS passed_at
FROM (SELECT monitor_id, received_date, list(arrival ORDER BY arrival) AS arrivals FROM impressions GROUP BY ALL)
JOIN $checks USING (monitor_id)
