-- uses: synced_activity_copy
SELECT * FROM synced_activity_copy
WHERE NOT (created_at >= TIMESTAMP '2024-11-01' AND created_at < TIMESTAMP '2024-12-01')
UNION ALL
SELECT * FROM activity_logs WHERE created_at >= TIMESTAMP '2024-11-01' AND created_at < TIMESTAMP '2024-12-01'
