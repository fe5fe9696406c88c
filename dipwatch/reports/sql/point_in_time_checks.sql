SELECT t.monitor_id, check_date, total, edit_id,
    CASE WHEN threshold > 0 THEN threshold::BIGINT END AS expected, total > expected AS acceptable
FROM $daily_totals t
LEFT JOIN threshold_edits e
    ON e.monitor_id = t.monitor_id AND timezone('UTC', edited_at) <= check_date + INTERVAL 36 HOUR
QUALIFY row_number() OVER (PARTITION BY t.monitor_id, check_date ORDER BY edited_at DESC, edit_id DESC) = 1
