SELECT count(*) AS total_rows, count(*) FILTER (WHERE user_id IS NULL) AS null_rows,
  coalesce(100.0 * count(*) FILTER (WHERE user_id IS NULL) / nullif(count(*), 0), 0)::DOUBLE AS null_pct,
  CASE WHEN coalesce(100.0 * count(*) FILTER (WHERE user_id IS NULL) / nullif(count(*), 0), 0) > 1 THEN 'failed' ELSE 'passed' END AS status
FROM fraud_transactions
