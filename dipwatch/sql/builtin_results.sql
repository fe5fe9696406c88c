SELECT *, actual > expected AS acceptable, $information AS information
FROM (
    SELECT feature_id, platform_id, coalesce(sum(impressions), 0)::BIGINT AS actual, expected::BIGINT AS expected
    FROM (VALUES
        ('olgil_epic', 'ios', 185000),
        ('olgil_epic', 'android', 48305),
        ('braze_epic', 'ios', 103000),
        ('braze_epic', 'android', 162170),
        ('olgil_banner', 'ios', 17038)
    ) thresholds (feature_id, platform_id, expected)
    LEFT JOIN (SELECT * FROM $builtin_counts WHERE received_date = '2024-03-07') USING (feature_id, platform_id)
    GROUP BY ALL
)
