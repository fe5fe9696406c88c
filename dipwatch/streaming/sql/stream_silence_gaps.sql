SELECT monitor_id, received_at AS silent_from,
    lead(received_at) OVER (PARTITION BY monitor_id ORDER BY received_at) AS silent_until
FROM (SELECT DISTINCT monitor_id, received_at FROM $matched)
QUALIFY coalesce(silent_until, (SELECT max(received_at) FROM pageview)) > received_at + INTERVAL 60 MINUTE
