WITH normal AS (
    SELECT monitor_id, list(total ORDER BY total) AS totals, count(*) AS days
    FROM $covered_totals
    WHERE NOT covered AND check_date IN (SELECT received_date FROM pageview)
    GROUP BY monitor_id
)
SELECT monitor_id, coalesce(days, 0) AS normal_days,
    totals[ceil(days / 10)::INT] AS low_total, totals[ceil(days / 2)::INT] AS median_total,
    nullif(low_total * 4 // 5, 0) AS suggested
FROM monitors
LEFT JOIN normal USING (monitor_id)
