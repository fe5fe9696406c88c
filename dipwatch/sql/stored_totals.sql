-- The total of every requested execution; null if it is unreadable.
SELECT execution_id,
    CASE WHEN count(row_no) = count(impressions) THEN coalesce(sum(impressions), 0)::BIGINT END AS total
FROM (SELECT DISTINCT execution_id FROM $requests)
LEFT JOIN $data_rows USING (execution_id)
GROUP BY execution_id
