WITH compared AS (
    SELECT feature_id, platform_id, t.check_date, t.total, t.total / nullif(earlier.total, 0) AS ratio
    FROM $daily_totals t
    JOIN $pair_monitors USING (monitor_id)
    LEFT JOIN $daily_totals earlier ON earlier.monitor_id = t.monitor_id AND earlier.check_date = t.check_date - 7
)
SELECT feature_id, check_date,
    max(total) FILTER (platform_id = 'ios') AS ios_total,
    max(total) FILTER (platform_id = 'android') AS android_total,
    max(ratio) FILTER (platform_id = 'ios') AS ios_ratio,
    max(ratio) FILTER (platform_id = 'android') AS android_ratio
FROM compared
GROUP BY feature_id, check_date
