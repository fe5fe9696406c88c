WITH RECURSIVE members AS (
    SELECT DISTINCT page_view_id, unnest(list_distinct([t.name FOR t IN ab_tests])) AS name
    FROM pageview
    WHERE page_view_id IS NOT NULL
), subsets AS (
    SELECT page_view_id, [name] AS test_names FROM members
    UNION ALL
    SELECT page_view_id, list_append(test_names, name)
    FROM subsets JOIN members USING (page_view_id)
    WHERE name > test_names[-1]
    QUALIFY count(*) OVER (PARTITION BY test_names, name) >= 2
)
SELECT test_names, count(*) AS pageviews, count(*) / (SELECT count(DISTINCT page_view_id) FROM pageview) AS support
FROM subsets
WHERE len(test_names) > 1
GROUP BY test_names
HAVING count(*) >= 2 AND count(*) * 1000 >= (SELECT count(DISTINCT page_view_id) FROM pageview)
