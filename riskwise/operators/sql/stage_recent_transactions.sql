SELECT t.transaction_id, t.user_id, t.amount, t.currency, t.status, t.created_at,
  u.email AS user_email, u.signup_country AS user_country
FROM fraud_transactions t LEFT JOIN fraud_users u ON t.user_id = u.user_id
WHERE t.created_at >= TIMESTAMP '2024-12-31 00:00:00'
