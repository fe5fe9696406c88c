-- Each pageview row once per component type that it views.
SELECT *, unnest(list_distinct([e.component.type FOR e IN component_events IF e.action = 'VIEW'])) AS component_type
FROM pageview
