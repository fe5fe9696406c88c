WITH ids AS (
    SELECT min(received_date) AS first_date, count(*) AS all_rows, count(DISTINCT pageview) AS forms,
        count(DISTINCT received_date) AS days, count(DISTINCT [browser_version]) AS versions
    FROM pageview
    WHERE page_view_id IS NOT NULL
    GROUP BY page_view_id
)
SELECT first_date, count(*) AS pageviews, sum(all_rows)::BIGINT AS records,
    sum(all_rows - forms)::BIGINT AS exact_copies,
    count(*) FILTER (forms > 1) AS resent_ids,
    count(*) FILTER (days > 1) AS multi_day_ids,
    count(*) FILTER (versions > 1) AS multi_version_ids,
    max(all_rows) AS max_records
FROM ids
GROUP BY first_date
