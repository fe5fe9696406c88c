SELECT *, actual > expected AS acceptable, $percentage_change::DOUBLE AS pct_change, $information AS information
FROM (
    SELECT monitor_id, check_date, check_no, total AS actual, expected
    FROM $daily_totals
    JOIN $checks USING (monitor_id)
)
