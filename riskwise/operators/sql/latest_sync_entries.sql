SELECT * FROM sync_control ORDER BY synced_at DESC, table_name, sync_date DESC LIMIT 10
