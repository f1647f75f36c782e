-- uses: synced_activity_copy
WITH c(chunk_no, chunk_start, chunk_end) AS (VALUES (1, DATE '2024-11-01', DATE '2024-11-07'),
  (2, DATE '2024-11-08', DATE '2024-11-14'), (3, DATE '2024-11-15', DATE '2024-11-21'),
  (4, DATE '2024-11-22', DATE '2024-11-28'), (5, DATE '2024-11-29', DATE '2024-11-30'))
SELECT CAST(chunk_no AS INTEGER) AS chunk_no, chunk_start, chunk_end,
  (SELECT count(*) FROM synced_activity_copy t WHERE CAST(t.created_at AS DATE) BETWEEN chunk_start AND chunk_end) AS rows_to_delete,
  (SELECT count(*) FROM activity_logs s WHERE CAST(s.created_at AS DATE) BETWEEN chunk_start AND chunk_end) AS rows_to_load
FROM c
