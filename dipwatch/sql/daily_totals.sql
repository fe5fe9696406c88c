SELECT monitor_id, check_date, coalesce(sum(impressions), 0)::BIGINT AS total
FROM (SELECT monitor_id, unnest((SELECT list(check_date) FROM $calendar)) AS check_date FROM monitors)
LEFT JOIN $version_counts USING (monitor_id, check_date)
GROUP BY ALL
