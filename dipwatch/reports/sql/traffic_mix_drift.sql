WITH shares AS (
    SELECT dimension_name, value, received_date AS day,
        count(*) / sum(count(*)) OVER (PARTITION BY dimension_name, received_date) AS share
    FROM (
        SELECT received_date,
            unnest(['device_type', 'browser_version', 'country_code']) AS dimension_name,
            unnest([device_type, browser_version, country_code]) AS value
        FROM pageview
    )
    GROUP BY dimension_name, value, received_date
), steps AS (
    SELECT received_date, lag(received_date) OVER (ORDER BY received_date) AS previous_date
    FROM (SELECT DISTINCT received_date FROM pageview)
), compared AS (
    SELECT dimension_name, received_date, previous_date,
        sum(share) FILTER (day = received_date) AS later, sum(share) FILTER (day = previous_date) AS earlier
    FROM steps JOIN shares ON day IN (received_date, previous_date)
    WHERE previous_date IS NOT NULL
    GROUP BY dimension_name, received_date, previous_date, value
)
SELECT dimension_name, received_date, previous_date,
    sum(abs(coalesce(later, 0) - coalesce(earlier, 0))) / 2 AS distance,
    count(*) - count(earlier) AS new_values, count(*) - count(later) AS gone_values
FROM compared
GROUP BY dimension_name, received_date, previous_date
