SELECT page_view_id, received_date, browser_version, device_type, element_no,
    e.component.type AS component_type, e.component.id AS component_id, e.action AS component_action
FROM (
    SELECT *, generate_subscripts(component_events, 1)::INT AS element_no, unnest(component_events) AS e FROM pageview
)
