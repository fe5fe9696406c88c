WITH releases AS (
    SELECT platform_id, browser_version, min(released_at) AS released_at FROM app_releases GROUP BY ALL
), placed AS (
    SELECT platform_id, received_date, received_at, page_view_id, released_at AS own_release
    FROM pageview
    JOIN (SELECT DISTINCT platform_id FROM app_releases) ON contains(device_type, upper(platform_id))
    LEFT JOIN releases USING (platform_id, browser_version)
    WHERE page_view_id IS NOT NULL
), lagging AS (
    SELECT *, CASE WHEN own_release IS NOT NULL THEN (
        SELECT count(*)::INT FROM releases r
        WHERE r.platform_id = placed.platform_id AND released_at > own_release AND released_at <= received_at
    ) END AS releases_behind
    FROM placed
)
SELECT platform_id, received_date, releases_behind, count(DISTINCT page_view_id) AS pageviews,
    pageviews / sum(pageviews) OVER (PARTITION BY platform_id, received_date) AS traffic_share
FROM lagging
GROUP BY platform_id, received_date, releases_behind
