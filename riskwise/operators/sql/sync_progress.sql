-- uses: activity_day_states, incremental_extract
SELECT 'activity_logs' AS table_name, s.sync_date, coalesce(m.mx, s.last_max_id) AS last_max_id,
  true AS is_finished, TIMESTAMP '2025-01-01 00:00:00' AS synced_at
FROM activity_day_states s
LEFT JOIN (SELECT CAST(created_at AS DATE) AS d, max(id) AS mx FROM incremental_extract GROUP BY 1) m ON m.d = s.sync_date
WHERE NOT s.is_finished
