WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY monitor_id) AS size
    FROM (SELECT DISTINCT monitor_id, page_view_id FROM $matched WHERE page_view_id IS NOT NULL)
)
SELECT a.monitor_id AS monitor_a, b.monitor_id AS monitor_b, a.size AS size_a, b.size AS size_b,
    count(*) AS shared_ids, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a
JOIN members b ON a.page_view_id = b.page_view_id AND a.monitor_id < b.monitor_id
GROUP BY a.monitor_id, b.monitor_id, a.size, b.size
