WITH days AS (
    SELECT *,
        count(*) FILTER (total > expected) OVER (PARTITION BY monitor_id, check_no ORDER BY check_date) AS passes
    FROM $daily_totals
    JOIN $checks USING (monitor_id)
)
SELECT monitor_id, check_no, min(check_date) AS first_date, max(check_date) AS last_date, count(*) AS failed_days,
    min(total) AS lowest_total, max(check_date) = (SELECT max(received_date) FROM pageview) AS ongoing
FROM days
WHERE total <= expected
GROUP BY monitor_id, check_no, passes
