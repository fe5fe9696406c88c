WITH exposures AS (
    SELECT browser_id, t.name AS test_name, t.variant AS variant, t.completed AS completed,
        count(DISTINCT t.variant) OVER (PARTITION BY browser_id, t.name) > 1 AS mixed
    FROM (SELECT browser_id, unnest(ab_tests) AS t FROM pageview)
    WHERE browser_id IS NOT NULL AND t.name IS NOT NULL AND t.variant IS NOT NULL
), variants AS (
    SELECT test_name, variant,
        count(DISTINCT browser_id) FILTER (NOT mixed) AS browsers,
        count(DISTINCT browser_id) FILTER (mixed) AS mixed_browsers,
        count(DISTINCT browser_id) FILTER (NOT mixed AND completed) AS completed_browsers,
        avg(browsers) OVER (PARTITION BY test_name) AS even
    FROM exposures
    GROUP BY test_name, variant
)
SELECT * EXCLUDE (even), sum((browsers - even) ** 2 / nullif(even, 0)) OVER (PARTITION BY test_name) AS chi_square
FROM variants
