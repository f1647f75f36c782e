SELECT coalesce(CAST(max(CAST(created_at AS DATE)) + INTERVAL 1 DAY AS DATE), DATE '2023-01-01') AS next_start
FROM activity_logs WHERE CAST(created_at AS DATE) < DATE '2025-01-01'
