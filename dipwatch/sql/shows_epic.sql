coalesce(list_bool_or([e.component.type = 'APP_EPIC' AND e.action = 'VIEW' FOR e IN component_events]), false)
