SELECT feature_id, platform_id, platform_id AS alert_target, 'check_failed' AS reason,
    'Data Lake Monitoring | Check Failed for ' || feature_id AS subject,
    e'The following checks failed:\n\nTotalImpressionsIsGreaterThan: ' || information AS message
FROM $builtin_results
WHERE NOT acceptable
