SELECT unnest(generate_series(min(received_date), max(received_date), INTERVAL 1 DAY))::DATE AS check_date
FROM pageview
