SELECT 'fraud_transactions' AS table_name, CASE WHEN max(created_at) IS NOT NULL THEN 'created_at' END AS column_used,
  max(created_at) AS latest,
  CAST(trunc(epoch_us(TIMESTAMP '2025-01-01 00:00:00' - max(created_at)) / 3600000000.0) AS BIGINT) AS hours_old,
  CAST(24 AS BIGINT) AS max_hours,
  CASE WHEN trunc(epoch_us(TIMESTAMP '2025-01-01 00:00:00' - max(created_at)) / 3600000000.0) <= 24 THEN 'passed' ELSE 'failed' END AS status
FROM fraud_transactions
UNION ALL
SELECT 'activity_logs', CASE WHEN max(updated_at) IS NOT NULL THEN 'updated_at' END, max(updated_at),
  CAST(trunc(epoch_us(TIMESTAMP '2025-01-01 00:00:00' - max(updated_at)) / 3600000000.0) AS BIGINT), 6,
  CASE WHEN trunc(epoch_us(TIMESTAMP '2025-01-01 00:00:00' - max(updated_at)) / 3600000000.0) <= 6 THEN 'passed' ELSE 'failed' END
FROM activity_logs
