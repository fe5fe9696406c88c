WITH experiments AS (
    SELECT *, unnest(ab_tests) AS test FROM $platform_rows WHERE NOT contains(path, '.mp3')
), shown AS (
    SELECT 'olgil_epic' AS feature_id, * FROM experiments
    WHERE contains(test.name, 'epic') AND test.completed = (platform_id = 'android')
    UNION ALL BY NAME
    SELECT 'olgil_banner' AS feature_id, * FROM experiments
    WHERE contains(test.name, 'banner') AND NOT test.completed AND platform_id = 'ios'
    UNION ALL BY NAME
    SELECT 'braze_epic' AS feature_id, * FROM $platform_rows WHERE $shows_epic
)
SELECT feature_id, platform_id, received_date, browser_version, count(DISTINCT page_view_id) AS impressions
FROM shown
GROUP BY ALL
