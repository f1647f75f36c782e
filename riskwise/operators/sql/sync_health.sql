-- uses: sync_state
SELECT table_name, sync_date, last_max_id, synced_at,
  CAST(trunc(epoch_us(TIMESTAMP '2024-12-01 00:00:00' - synced_at) / 3600000000.0) AS BIGINT) AS hours_stalled
FROM sync_state WHERE NOT is_finished AND synced_at < TIMESTAMP '2024-11-30 00:00:00'
