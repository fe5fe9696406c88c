WITH runs AS (
    SELECT DISTINCT execution_id, feature_id, platform_id, monitor_id, run_state, total AS actual,
        CASE WHEN stage = 'PROD' THEN platform_id ELSE 'testing-alerts' END AS alert_target,
        'Data Lake Monitoring | Check Failed for ' || feature_id AS subject
    FROM $requests
    JOIN $pair_monitors USING (feature_id, platform_id)
    JOIN $latest_states USING (execution_id)
    JOIN $stored_totals USING (execution_id)
)
SELECT execution_id, feature_id, platform_id, alert_target, 'run_failed' AS reason, subject,
    'The monitor''s query did not complete, so its results couldn''t be checked.' AS message
FROM runs
WHERE run_state IN ('FAILED', 'CANCELLED')
UNION ALL
SELECT execution_id, feature_id, platform_id, alert_target, 'check_failed', subject,
    e'The following checks failed:\n\n'
    || string_agg('TotalImpressionsIsGreaterThan: ' || $information, e'\n' ORDER BY check_no)
FROM runs
JOIN $checks USING (monitor_id)
WHERE run_state = 'SUCCEEDED' AND actual <= expected
GROUP BY execution_id, feature_id, platform_id, alert_target, subject
