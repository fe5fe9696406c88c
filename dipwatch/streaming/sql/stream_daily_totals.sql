SELECT monitor_id, check_date AS received_date, total, $failed_checks AS failed_checks
FROM $daily_totals
JOIN monitors USING (monitor_id)
WHERE total > 0
