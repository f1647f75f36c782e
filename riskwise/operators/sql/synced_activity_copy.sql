SELECT a.* FROM activity_logs a
JOIN (SELECT sync_date, max(last_max_id) AS mx FROM sync_control GROUP BY 1) m ON CAST(a.created_at AS DATE) = m.sync_date
WHERE a.id <= m.mx
