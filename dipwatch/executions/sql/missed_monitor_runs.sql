WITH due AS (
    SELECT feature_id, platform_id, unnest((
        SELECT generate_series(min(day), max(day), INTERVAL 1 DAY)
        FROM (SELECT timezone('UTC', sent_at)::DATE AS day FROM queue_messages)
    ))::DATE AS run_date
    FROM $listed_pairs
), runs AS (
    SELECT *, timezone('UTC', sent_at)::DATE AS run_date
    FROM $requests LEFT JOIN $latest_states USING (execution_id)
    WHERE stage = 'PROD'
)
SELECT feature_id, platform_id, run_date, count(DISTINCT execution_id) AS executions,
    CASE WHEN executions = 0 THEN 'not_started' ELSE 'not_succeeded' END AS reason
FROM due
LEFT JOIN runs USING (feature_id, platform_id, run_date)
GROUP BY feature_id, platform_id, run_date
HAVING count(*) FILTER (run_state = 'SUCCEEDED') = 0
