SELECT execution_id, run_state, changed_at
FROM execution_states
QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY changed_at DESC, state_id DESC) = 1
