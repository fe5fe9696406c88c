WITH lines AS (
    SELECT monitor_id, check_date, check_no, actual <= expected AS failed,
        'TotalImpressionsIsGreaterThan: ' || $information AS line
    FROM (SELECT *, total AS actual FROM $daily_totals)
    LEFT JOIN $checks USING (monitor_id)
)
SELECT monitor_id, check_date, coalesce(bool_or(failed), false) AS alert,
    coalesce(
        e'The following checks failed:\n\n' || string_agg(line, e'\n' ORDER BY check_no) FILTER (failed),
        string_agg(line, e'\n' ORDER BY check_no),
        ''
    ) AS message
FROM lines
GROUP BY monitor_id, check_date
