SELECT monitor_id, received_date, count(*) AS browsers, sum(seen)::BIGINT AS impressions,
    sum(least(seen, 5))::BIGINT AS capped_impressions,
    first(browser_id ORDER BY seen DESC, browser_id) AS top_browser_id, max(seen) / sum(seen) AS top_share
FROM (
    SELECT monitor_id, received_date, browser_id, count(DISTINCT page_view_id) AS seen
    FROM $matched
    WHERE page_view_id IS NOT NULL AND browser_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY monitor_id, received_date
