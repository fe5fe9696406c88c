SELECT monitor_id, check_no,
    count(*) FILTER (total <= expected AND covered) AS caught_days,
    count(*) FILTER (total <= expected AND NOT covered) AS false_days,
    count(*) FILTER (total > expected AND covered) AS missed_days,
    count(*) FILTER (total > expected AND NOT covered) AS quiet_days,
    caught_days / nullif(caught_days + false_days, 0) AS alert_precision,
    caught_days / nullif(caught_days + missed_days, 0) AS alert_recall
FROM $checks
LEFT JOIN $covered_totals USING (monitor_id)
GROUP BY monitor_id, check_no
