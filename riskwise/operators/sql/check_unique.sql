SELECT transaction_id AS value, count(*) AS rows FROM fraud_transactions
WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
