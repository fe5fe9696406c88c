SELECT execution_id, run_state, changed_at, first_changed_at, entries,
    CASE
        WHEN run_state = 'SUCCEEDED' THEN 'check'
        WHEN run_state IN ('FAILED', 'CANCELLED') THEN 'alert'
        ELSE 'wait'
    END AS next_step
FROM $latest_states
JOIN (
    SELECT execution_id, min(changed_at) AS first_changed_at, count(DISTINCT state_id) AS entries
    FROM execution_states
    GROUP BY ALL
) USING (execution_id)
