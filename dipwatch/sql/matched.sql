-- Each pageview row once per monitor that it matches.
SELECT monitor_id, pageview.*
FROM pageview
JOIN monitors ON contains(device_type, device_text)
WHERE (skip_text IS NULL OR NOT contains(path, skip_text)) AND $one_element_fits
