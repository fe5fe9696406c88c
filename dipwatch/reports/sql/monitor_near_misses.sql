WITH texts (original) AS (
    SELECT unnest([device_type] || coalesce([t.name FOR t IN ab_tests], [])) FROM pageview
    UNION SELECT unnest(flatten([[e.component.type, e.action] FOR e IN component_events])) FROM pageview
    UNION SELECT unnest([device_text, test_text, component_type, component_action]) FROM monitors
), folding AS (
    SELECT original, trim(translate(original, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS text
    FROM texts
), containing AS (
    SELECT a.original AS whole, b.original AS part, a.text = b.text AS equal
    FROM folding a JOIN folding b ON contains(a.text, b.text)
), scoped AS (
    SELECT pageview.*, monitors.*
    FROM pageview JOIN containing ON whole = device_type JOIN monitors ON part = device_text
    WHERE page_view_id IS NOT NULL AND (skip_text IS NULL OR NOT contains(path, skip_text))
), loose AS (
    SELECT monitor_id, received_date, page_view_id
    FROM (SELECT *, unnest(ab_tests) AS t FROM scoped)
    JOIN containing ON whole = t.name AND part = test_text
    WHERE t.completed = test_completed
    UNION
    SELECT monitor_id, received_date, page_view_id
    FROM (SELECT *, unnest(component_events) AS e FROM scoped)
    JOIN containing a ON a.equal AND a.whole = e.component.type AND a.part = component_type
    JOIN containing b ON b.equal AND b.whole = e.action AND b.part = component_action
)
SELECT monitor_id, received_date, count(is_strict) AS strict_ids, count(*) AS loose_ids,
    loose_ids - strict_ids AS missed_ids
FROM loose
LEFT JOIN (
    SELECT DISTINCT monitor_id, received_date, page_view_id, true AS is_strict FROM $matched
) USING (monitor_id, received_date, page_view_id)
GROUP BY monitor_id, received_date
