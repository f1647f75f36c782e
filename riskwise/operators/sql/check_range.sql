SELECT min(amount) AS observed_min, max(amount) AS observed_max,
  CASE WHEN coalesce(min(amount) >= 0, true) AND coalesce(max(amount) <= 1000000, true) THEN 'passed' ELSE 'failed' END AS status
FROM fraud_transactions
