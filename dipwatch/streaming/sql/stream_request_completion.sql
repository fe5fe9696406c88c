SELECT message_id, r.execution_id, run_state, changed_at AS finished_at, changed_at IS NULL AS timed_out
FROM $requests r
LEFT JOIN execution_states s
    ON s.execution_id = r.execution_id
    AND run_state IN ('SUCCEEDED', 'FAILED', 'CANCELLED')
    AND changed_at BETWEEN sent_at AND sent_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY changed_at, state_id) = 1
