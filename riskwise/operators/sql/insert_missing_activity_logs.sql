-- uses: synced_activity_copy, latest_activity
WITH t AS (SELECT id, arg_min_null(user_id, updated_at) AS user_id, arg_min_null(event_name, updated_at) AS event_name,
             arg_min_null(event_type, updated_at) AS event_type, arg_min_null(entity_id, updated_at) AS entity_id,
             arg_min_null(entity_type, updated_at) AS entity_type, arg_min_null(properties, updated_at) AS properties,
             arg_min_null(session_id, updated_at) AS session_id, arg_min_null(created_at, updated_at) AS created_at,
             min(updated_at) AS updated_at
           FROM synced_activity_copy GROUP BY id)
SELECT * FROM t UNION ALL SELECT * FROM latest_activity WHERE id NOT IN (SELECT id FROM t)
