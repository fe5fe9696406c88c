WITH history AS (
    SELECT t.*, earlier.total AS earlier_total,
        median(earlier.total) OVER (PARTITION BY t.monitor_id, t.check_date) AS baseline
    FROM $daily_totals t
    JOIN $daily_totals earlier
        ON earlier.monitor_id = t.monitor_id AND earlier.check_date BETWEEN t.check_date - 14 AND t.check_date - 1
)
SELECT monitor_id, check_date, total, baseline, median(abs(earlier_total - baseline)) AS spread,
    (total - baseline) / nullif(spread, 0) AS score, total < baseline - 5 * spread AS too_low
FROM history
GROUP BY monitor_id, check_date, total, baseline
HAVING count(*) = 14
