WITH counts AS (
    SELECT monitor_id, event_date, count(DISTINCT page_view_id) AS in_the_end,
        count(DISTINCT page_view_id) FILTER (timezone('UTC', received_at) < event_date + INTERVAL 36 HOUR) AS by_noon
    FROM (SELECT *, timezone('UTC', event_at)::DATE AS event_date FROM $matched)
    WHERE event_at IS NOT NULL AND page_view_id IS NOT NULL
    GROUP BY monitor_id, event_date, browser_version
), totals AS (
    SELECT monitor_id, event_date, sum(by_noon)::BIGINT AS noon_total, sum(in_the_end)::BIGINT AS final_total
    FROM counts
    GROUP BY ALL
)
SELECT totals.*, len([t FOR t IN thresholds IF t > 0 AND t >= noon_total AND t < final_total]) AS premature_alerts
FROM totals
JOIN monitors USING (monitor_id)
