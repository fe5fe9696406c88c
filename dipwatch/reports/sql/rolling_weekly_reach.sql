WITH seen AS (
    SELECT DISTINCT component_type, browser_id, received_date,
        min(received_date) OVER (PARTITION BY component_type, browser_id) AS first_date
    FROM $views
    WHERE browser_id IS NOT NULL
)
SELECT component_type, end_date,
    count(DISTINCT browser_id) FILTER (received_date = end_date) AS day_browsers,
    count(DISTINCT browser_id) FILTER (received_date BETWEEN end_date - 6 AND end_date) AS week_browsers,
    count(DISTINCT browser_id) FILTER (first_date = end_date) AS new_browsers
FROM (SELECT *, unnest((SELECT list(check_date) FROM $calendar)) AS end_date FROM seen)
GROUP BY component_type, end_date
