SELECT user_id, count(*) AS total_transactions, count(*) FILTER (WHERE is_successful) AS successful_transactions,
  sum(amount) AS total_amount, avg(amount::DOUBLE) AS avg_amount, max(amount) AS max_amount,
  min(created_at) AS first_transaction_at, max(created_at) AS last_transaction_at,
  count(DISTINCT country_code) AS unique_countries, count(DISTINCT device_id) AS unique_devices
FROM fraud_transactions WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
