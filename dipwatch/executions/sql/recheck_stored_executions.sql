SELECT *, actual > expected AS acceptable, $percentage_change::DOUBLE AS pct_change, $information AS information
FROM (
    SELECT DISTINCT execution_id, feature_id, platform_id, check_no, total AS actual, expected
    FROM $requests
    JOIN $pair_monitors USING (feature_id, platform_id)
    JOIN $checks USING (monitor_id)
    JOIN $latest_states USING (execution_id)
    JOIN $stored_totals USING (execution_id)
    WHERE run_state = 'SUCCEEDED' AND total IS NOT NULL
)
