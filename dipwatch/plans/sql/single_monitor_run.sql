SELECT check_no, actual, expected, actual > expected AS acceptable, $information AS information
FROM (
    SELECT check_no, expected, coalesce(total, 0) AS actual
    FROM $listed_pairs
    JOIN $pair_monitors USING (feature_id, platform_id)
    JOIN $checks USING (monitor_id)
    LEFT JOIN (SELECT * FROM $daily_totals WHERE check_date = '2024-03-07') USING (monitor_id)
    WHERE feature_id = 'appeal_card' AND platform_id = 'android'
)
