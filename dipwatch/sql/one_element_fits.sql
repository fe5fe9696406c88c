list_bool_or([contains(t.name, test_text) AND t.completed = test_completed FOR t IN ab_tests])
OR list_bool_or([e.component.type = component_type AND e.action = component_action FOR e IN component_events])
