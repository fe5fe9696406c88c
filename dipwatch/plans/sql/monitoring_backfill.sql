SELECT monitor_id, check_date, total, coalesce(versions, 0) AS versions,
    $failed_checks AS failed_checks, $failed_checks = 0 AS acceptable
FROM $daily_totals
JOIN monitors USING (monitor_id)
LEFT JOIN (
    SELECT monitor_id, check_date, count(*) AS versions FROM $version_counts WHERE impressions > 0 GROUP BY ALL
) USING (monitor_id, check_date)
