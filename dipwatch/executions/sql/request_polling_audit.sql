WITH logged AS (
    SELECT execution_id, count(*) AS entries,
        min(changed_at) FILTER (run_state IN ('SUCCEEDED', 'FAILED', 'CANCELLED')) AS finished_at
    FROM execution_states
    GROUP BY execution_id
)
SELECT execution_id, count(DISTINCT message_id) AS messages, count(message_id) AS deliveries, finished_at,
    count(*) FILTER (due_at >= finished_at) AS checks,
    CASE
        WHEN messages = 0 THEN 'never_queued'
        WHEN entries IS NULL THEN 'unknown_execution'
        WHEN finished_at IS NULL THEN 'unfinished'
        WHEN checks = 0 THEN 'lost'
        WHEN checks = 1 THEN 'checked_once'
        ELSE 'checked_again'
    END AS verdict
FROM $requests
FULL JOIN logged USING (execution_id)
GROUP BY execution_id, finished_at, entries
