SELECT * FROM monitors
QUALIFY monitor_id = min(monitor_id) OVER (PARTITION BY feature_id, platform_id)
