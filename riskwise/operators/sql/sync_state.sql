SELECT table_name, sync_date, arg_max(last_max_id, synced_at) AS last_max_id,
  arg_max(is_finished, synced_at) AS is_finished, max(synced_at) AS synced_at
FROM sync_control GROUP BY 1, 2
