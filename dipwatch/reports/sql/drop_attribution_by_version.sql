SELECT *,
    CASE WHEN loss > 0 THEN loss / sum(greatest(loss, 0)) OVER (PARTITION BY monitor_id) END AS loss_share,
    row_number() OVER (PARTITION BY monitor_id ORDER BY loss DESC, browser_version NULLS FIRST)::INT AS loss_rank
FROM (
    SELECT monitor_id, browser_version,
        count(DISTINCT page_view_id) FILTER (received_date = '2024-02-29') AS impressions_before,
        count(DISTINCT page_view_id) FILTER (received_date = '2024-03-07') AS impressions_now,
        impressions_before - impressions_now AS loss
    FROM $matched
    WHERE received_date IN ('2024-02-29', '2024-03-07')
    GROUP BY monitor_id, browser_version
)
