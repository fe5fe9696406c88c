SELECT page_view_id, received_at, browser_version, path,
    min(received_at) OVER (PARTITION BY page_view_id) AS first_received_at, coalesce(types, []) AS viewed_types
FROM pageview
LEFT JOIN (
    SELECT page_view_id, list_sort(list(DISTINCT component_type)) AS types FROM $views GROUP BY ALL
) USING (page_view_id)
WHERE page_view_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY page_view_id ORDER BY received_at DESC, browser_version DESC NULLS LAST, path DESC NULLS LAST
) = 1
