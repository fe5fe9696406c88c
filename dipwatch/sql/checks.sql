SELECT *
FROM (
    SELECT monitor_id, generate_subscripts(thresholds, 1)::INT AS check_no, unnest(thresholds)::BIGINT AS expected
    FROM monitors
)
WHERE expected > 0
