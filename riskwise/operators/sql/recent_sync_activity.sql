SELECT table_name, CAST(synced_at AS DATE) AS day, count(*) AS ledger_rows,
  count(*) FILTER (WHERE is_finished) AS finished_rows, max(last_max_id) AS max_id
FROM sync_control WHERE synced_at >= TIMESTAMP '2024-11-24 00:00:00' AND synced_at < TIMESTAMP '2024-12-01 00:00:00'
GROUP BY 1, 2
