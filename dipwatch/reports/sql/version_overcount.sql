SELECT monitor_id, received_date, sum(versions)::BIGINT AS total, count(*) AS pageviews,
    count(*) FILTER (versions > 1) AS multi_version_ids, total / pageviews AS overcount_ratio
FROM (
    SELECT monitor_id, received_date, page_view_id, count(DISTINCT [browser_version]) AS versions
    FROM $matched
    WHERE page_view_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY monitor_id, received_date
