WITH messages AS (
    SELECT m.*, run_state
    FROM $decoded m
    LEFT JOIN execution_states s ON s.execution_id = m.execution_id AND changed_at <= due_at
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY changed_at DESC, state_id DESC) = 1
), decided AS (
    SELECT message_id, stage, platform_id, total, CASE
        WHEN execution_id IS NULL THEN 'dropped'
        WHEN list_no IS NULL OR platform_id NOT IN ('ios', 'android') THEN 'error'
        WHEN run_state IN ('FAILED', 'CANCELLED') THEN 'run_failed'
        WHEN run_state IS DISTINCT FROM 'SUCCEEDED' THEN 'requeued'
        WHEN monitor_id IS NULL OR total IS NULL THEN 'error'
        WHEN $failed_checks > 0 THEN 'check_failed'
        ELSE 'passed'
    END AS outcome
    FROM messages
    LEFT JOIN features USING (feature_id)
    LEFT JOIN $pair_monitors USING (feature_id, platform_id)
    LEFT JOIN $stored_totals USING (execution_id)
)
SELECT message_id, outcome,
    CASE WHEN outcome IN ('check_failed', 'passed') THEN total END AS total,
    CASE WHEN outcome IN ('run_failed', 'check_failed') THEN
        CASE WHEN stage = 'PROD' THEN platform_id ELSE 'testing-alerts' END
    END AS alert_target
FROM decided
