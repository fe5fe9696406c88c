WITH RECURSIVE passes AS (
    SELECT monitor_id, 0 AS rounds, list(total::HUGEINT) AS kept FROM $daily_totals GROUP BY monitor_id
    UNION ALL
    SELECT monitor_id, rounds + 1, near
    FROM (
        SELECT *, [x FOR x IN kept IF (n * x - total) * (n * x - total) <= 4 * (n * squares - total * total)] AS near
        FROM (SELECT *, len(kept) AS n, list_sum(kept) AS total, list_sum([x * x FOR x IN kept]) AS squares FROM passes)
    )
    WHERE len(near) < n
)
SELECT monitor_id, rounds, len(kept) AS kept_days, list_avg(kept) AS baseline, list_stddev_pop(kept) AS deviation
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY monitor_id)
