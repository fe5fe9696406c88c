SELECT feature_id, list_no, platform_id, min(place) AS place
FROM (
    SELECT feature_id, list_no, unnest(listed) AS platform_id, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, coalesce(platforms, ['ios', 'android']) AS listed FROM features)
)
WHERE platform_id IS NOT NULL
GROUP BY ALL
