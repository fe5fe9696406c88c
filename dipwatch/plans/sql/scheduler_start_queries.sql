SELECT *, $request_body AS body
FROM (
    SELECT feature_id, platform_id, browser_version, impressions,
        '20240307-' || md5(to_json(['DEV', '1', feature_id, platform_id])::VARCHAR) AS execution_id
    FROM $listed_pairs
    JOIN $pair_monitors USING (feature_id, platform_id)
    JOIN $version_counts USING (monitor_id)
    WHERE check_date = '2024-03-07'
)
