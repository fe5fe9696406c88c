WITH listed AS (SELECT feature_id, platform_id FROM $listed_pairs)
SELECT feature_id, platform_id, 'unknown_platform' AS problem
FROM (SELECT * FROM listed UNION SELECT feature_id, platform_id FROM monitors)
WHERE platform_id NOT IN ('ios', 'android')
UNION
SELECT feature_id, platform_id, 'no_monitor' FROM listed ANTI JOIN monitors USING (feature_id, platform_id)
UNION
SELECT feature_id, platform_id, 'unknown_feature' FROM monitors ANTI JOIN features USING (feature_id)
UNION
SELECT feature_id, platform_id, 'not_scheduled'
FROM monitors SEMI JOIN features USING (feature_id) ANTI JOIN listed USING (feature_id, platform_id)
UNION
SELECT feature_id, platform_id, 'no_rule' FROM monitors
WHERE (test_text IS NULL OR test_completed IS NULL) AND (component_type IS NULL OR component_action IS NULL)
UNION
SELECT feature_id, platform_id, 'no_checks' FROM monitors ANTI JOIN $checks USING (monitor_id)
UNION
SELECT feature_id, platform_id, 'bad_threshold' FROM monitors
WHERE list_bool_or([t IS NULL OR t <= 0 FOR t IN thresholds])
