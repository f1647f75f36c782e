WITH t AS (SELECT * FROM fraud_transactions WHERE transaction_id IS NOT NULL),
f AS (
  SELECT transaction_id, user_id, device_id, amount, currency, payment_method, country_code, created_at,
    count(*) OVER (PARTITION BY user_id ORDER BY created_at
                   RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS txn_count_1h,
    count(*) OVER (PARTITION BY user_id ORDER BY created_at
                   RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS txn_count_24h,
    sum(amount) OVER (PARTITION BY user_id ORDER BY created_at
                   RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS amount_sum_24h,
    avg(CAST(amount AS DOUBLE)) OVER (PARTITION BY user_id) AS user_avg_amount
  FROM t)
SELECT transaction_id, user_id, device_id, amount, currency, payment_method, country_code, created_at,
  txn_count_1h, txn_count_24h, CAST(amount_sum_24h AS DECIMAL(18,2)) AS amount_sum_24h,
  CAST(hour(created_at) AS INTEGER) AS hour_of_day,
  CAST(dayofweek(created_at) + 1 AS INTEGER) AS day_of_week,
  hour(created_at) BETWEEN 0 AND 5 AS is_night_transaction,
  dayofweek(created_at) IN (0, 6) AS is_weekend,
  user_avg_amount,
  amount % 100 = 0 AS is_round_amount,
  CASE WHEN amount IS NULL THEN NULL
       WHEN user_avg_amount > 0 THEN (CAST(amount AS DOUBLE) - user_avg_amount) / user_avg_amount
       ELSE 0 END AS amount_deviation_ratio,
  coalesce(txn_count_1h > 5, false) AS high_velocity_1h,
  coalesce(txn_count_24h > 20, false) AS high_velocity_24h,
  coalesce(CASE WHEN amount IS NULL THEN NULL
       WHEN user_avg_amount > 0 THEN (CAST(amount AS DOUBLE) - user_avg_amount) / user_avg_amount
       ELSE 0 END > 3, false) AS unusual_amount
FROM f
