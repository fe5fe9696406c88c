SELECT feature_id, platform_id, row_number() OVER (ORDER BY list_no, feature_id, place)::INT AS run_order,
    monitor_id, len([t FOR t IN thresholds IF t > 0])::INT AS checks
FROM $listed_pairs
LEFT JOIN $pair_monitors USING (feature_id, platform_id)
