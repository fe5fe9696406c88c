SELECT feature_id, platform_id, count(*) AS executions,
    count(*) FILTER (run_state IN ('FAILED', 'CANCELLED')) AS failed,
    coalesce(sum(bytes), 0)::BIGINT AS scanned_bytes,
    median(duration) FILTER (run_state = 'SUCCEEDED') AS median_us,
    max(duration) FILTER (run_state = 'SUCCEEDED') AS max_us
FROM (SELECT DISTINCT execution_id, feature_id, platform_id FROM $requests)
JOIN $latest_states USING (execution_id)
JOIN (
    SELECT execution_id, max(scanned_bytes) AS bytes, epoch_us(max(changed_at)) - epoch_us(min(changed_at)) AS duration
    FROM execution_states
    GROUP BY execution_id
) USING (execution_id)
GROUP BY feature_id, platform_id
