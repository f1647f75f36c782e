WITH st AS (SELECT sync_date, arg_max(last_max_id, synced_at) AS last_max_id, arg_max(is_finished, synced_at) AS is_finished
            FROM sync_control WHERE table_name = 'activity_logs' GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS sync_date)
SELECT d.sync_date, st.sync_date IS NOT NULL AS has_row, coalesce(last_max_id, 0) AS last_max_id,
  coalesce(is_finished, false) AS is_finished
FROM d LEFT JOIN st ON d.sync_date = st.sync_date
