-- The distinct data rows of stored results; a bad one has no impressions.
SELECT DISTINCT execution_id, row_no, cells[1] AS browser_version,
    CASE WHEN regexp_full_match(cells[2], '[+-]?[0-9]+') THEN try_cast(cells[2] AS INT) END AS impressions
FROM execution_rows
WHERE row_no > 0
