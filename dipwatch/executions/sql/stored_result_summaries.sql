SELECT execution_id, count(row_no) AS data_rows, count(row_no) - count(impressions) AS bad_rows,
    CASE WHEN bad_rows = 0 THEN coalesce(sum(impressions), 0)::BIGINT END AS total,
    CASE WHEN bad_rows = 0 THEN
        coalesce(string_agg(coalesce(browser_version, 'null') || ': ' || impressions, e'\n' ORDER BY row_no), '')
    END AS summary
FROM (SELECT DISTINCT execution_id FROM execution_rows)
LEFT JOIN $data_rows USING (execution_id)
GROUP BY execution_id
