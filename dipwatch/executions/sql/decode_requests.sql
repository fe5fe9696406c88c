SELECT message_id, count(*) AS deliveries, feature_id, platform_id, execution_id,
    CASE
        WHEN execution_id IS NULL THEN 'malformed'
        WHEN list_no IS NULL THEN 'unknown_feature'
        WHEN platform_id NOT IN ('ios', 'android') THEN 'unknown_platform'
        WHEN monitor_id IS NULL THEN 'unsupported_pair'
        ELSE 'ok'
    END AS verdict
FROM $decoded
LEFT JOIN features USING (feature_id)
LEFT JOIN $pair_monitors USING (feature_id, platform_id)
GROUP BY ALL
