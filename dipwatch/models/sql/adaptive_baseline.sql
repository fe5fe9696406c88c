WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY check_date) AS day_no FROM $daily_totals
), baselines AS (
    SELECT monitor_id, 8 AS day_no, median(total) AS baseline FROM days WHERE day_no <= 7 GROUP BY monitor_id
    UNION ALL
    SELECT monitor_id, day_no + 1,
        CASE WHEN total > baseline / 2 THEN 0.75 * baseline + 0.25 * total::DOUBLE ELSE baseline END
    FROM baselines JOIN days USING (monitor_id, day_no)
)
SELECT monitor_id, check_date, total, baseline, total <= baseline / 2 AS alert
FROM baselines
JOIN days USING (monitor_id, day_no)
