SELECT user_id AS value, count(*) AS child_rows FROM fraud_transactions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM fraud_users WHERE user_id IS NOT NULL) GROUP BY 1
