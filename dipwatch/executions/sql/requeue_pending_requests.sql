SELECT stage, execution_id, feature_id, platform_id, count(DISTINCT message_id) AS attempts,
    max(due_at) + INTERVAL 180 SECOND AS next_due_at, $request_body AS body
FROM $requests
SEMI JOIN monitors USING (feature_id, platform_id)
ANTI JOIN (SELECT * FROM $latest_states WHERE run_state IN ('SUCCEEDED', 'FAILED', 'CANCELLED')) USING (execution_id)
GROUP BY ALL
