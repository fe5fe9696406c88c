SELECT platform_id, browser_version, min(received_at) AS first_seen_at,
    min(received_at) FILTER (WHERE $shows_epic) AS first_epic_at, count(*) AS records,
    CASE WHEN released IS NULL THEN 'unlisted' WHEN first_seen_at < released THEN 'early' ELSE 'released' END
        AS release_state
FROM $platform_rows
LEFT JOIN (
    SELECT platform_id, browser_version, min(released_at) AS released FROM app_releases GROUP BY ALL
) USING (platform_id, browser_version)
WHERE browser_version IS NOT NULL
GROUP BY platform_id, browser_version, released
