SELECT *, EXISTS (
    SELECT 1 FROM incidents i
    WHERE i.monitor_id = t.monitor_id AND first_date <= check_date AND (last_date IS NULL OR check_date <= last_date)
) AS covered
FROM $daily_totals t
