SELECT status AS value, count(*) AS rows FROM fraud_transactions
WHERE status IS NOT NULL AND status NOT IN ('pending', 'completed', 'failed', 'cancelled') GROUP BY 1
