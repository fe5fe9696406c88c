WITH pairs AS (
    SELECT feature_id, platform_id, thresholds, CASE WHEN monitor_id IS NOT NULL THEN coalesce(total, 0) END AS total
    FROM $listed_pairs
    LEFT JOIN $pair_monitors USING (feature_id, platform_id)
    LEFT JOIN (SELECT * FROM $daily_totals WHERE check_date = '2024-03-07') USING (monitor_id)
)
SELECT feature_id, platform_id,
    CASE WHEN total IS NULL THEN 'error' WHEN $failed_checks > 0 THEN 'alert' ELSE 'ok' END AS outcome,
    total,
    $failed_checks AS failed_checks,
    CASE WHEN $failed_checks > 0 THEN 'Data Lake Monitoring | Check Failed for ' || feature_id END AS subject
FROM pairs
