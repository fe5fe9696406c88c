SELECT received_date, browser_version, impressions
FROM $builtin_counts
WHERE feature_id = 'olgil_epic' AND platform_id = 'android'
