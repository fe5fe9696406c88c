SELECT *
FROM (SELECT *, unnest(['ios', 'android']) AS platform_id FROM pageview)
WHERE contains(device_type, upper(platform_id))
