SELECT monitor_id, row_number() OVER (PARTITION BY monitor_id ORDER BY impressions DESC, page)::INT AS page_rank,
    page, impressions, impressions / sum(impressions) OVER (PARTITION BY monitor_id) AS impression_share
FROM (
    SELECT monitor_id, split_part(path, '?', 1) AS page, count(DISTINCT page_view_id) AS impressions
    FROM $matched
    WHERE path IS NOT NULL AND page_view_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY page_rank <= 10
