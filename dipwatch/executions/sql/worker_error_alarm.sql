SELECT stage, time_bucket(INTERVAL 5 MINUTE, due_at) AS period_start,
    count(execution_id) FILTER (list_no IS NULL OR platform_id NOT IN ('ios', 'android')) AS errors,
    count(*) AS deliveries
FROM $decoded
LEFT JOIN features USING (feature_id)
GROUP BY stage, period_start
HAVING errors > 0
