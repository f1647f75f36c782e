SELECT id, arg_max_null(user_id, updated_at) AS user_id, arg_max_null(event_name, updated_at) AS event_name,
  arg_max_null(event_type, updated_at) AS event_type, arg_max_null(entity_id, updated_at) AS entity_id,
  arg_max_null(entity_type, updated_at) AS entity_type, arg_max_null(properties, updated_at) AS properties,
  arg_max_null(session_id, updated_at) AS session_id, arg_max_null(created_at, updated_at) AS created_at,
  max(updated_at) AS updated_at
FROM activity_logs GROUP BY id
