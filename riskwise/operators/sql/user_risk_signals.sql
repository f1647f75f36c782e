WITH u AS (SELECT * FROM fraud_users WHERE user_id IS NOT NULL),
t AS (SELECT user_id, count(*) AS total_transactions,
             count(*) FILTER (WHERE is_successful) AS successful_transactions,
             sum(amount) AS total_amount, avg(CAST(amount AS DOUBLE)) AS avg_amount,
             count(DISTINCT country_code) AS unique_countries, count(DISTINCT device_id) AS unique_devices
      FROM fraud_transactions WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id),
l AS (SELECT user_id, count(*) AS fraud_count, count(*) FILTER (WHERE is_confirmed) AS confirmed_fraud_count,
             max(detected_at) AS last_fraud_at
      FROM fraud_labels WHERE user_id IS NOT NULL GROUP BY user_id),
d AS (SELECT user_id, count(*) AS device_count, count(*) FILTER (WHERE is_emulator) AS emulator_count,
             count(*) FILTER (WHERE is_rooted) AS rooted_count
      FROM devices WHERE device_id IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id),
j AS (
  SELECT u.user_id, account_status, is_verified, verification_level, signup_source, signup_country,
    u.created_at AS registered_at, last_login_at,
    CAST(DATE '2025-01-01' - CAST(u.created_at AS DATE) AS INTEGER) AS account_age_days,
    coalesce(total_transactions, 0) AS total_transactions,
    coalesce(successful_transactions, 0) AS successful_transactions,
    CAST(coalesce(total_amount, 0) AS DECIMAL(18,2)) AS total_amount,
    coalesce(avg_amount, 0) AS avg_amount,
    coalesce(unique_countries, 0) AS unique_countries, coalesce(unique_devices, 0) AS unique_devices,
    coalesce(fraud_count, 0) AS fraud_count, coalesce(confirmed_fraud_count, 0) AS confirmed_fraud_count,
    last_fraud_at,
    coalesce(device_count, 0) AS device_count, coalesce(emulator_count, 0) AS emulator_count,
    coalesce(rooted_count, 0) AS rooted_count
  FROM u LEFT JOIN t USING (user_id) LEFT JOIN l USING (user_id) LEFT JOIN d USING (user_id))
SELECT *,
  confirmed_fraud_count > 0 AS has_fraud_history,
  emulator_count > 0 AS uses_emulator,
  unique_countries > 5 AS multi_country_user,
  unique_devices > 10 AS multi_device_user,
  coalesce(account_age_days < 7, false) AS is_new_account,
  CAST((CASE WHEN confirmed_fraud_count > 0 THEN 30 ELSE 0 END)
     + (CASE WHEN emulator_count > 0 THEN 20 ELSE 0 END)
     + (CASE WHEN rooted_count > 0 THEN 15 ELSE 0 END)
     + (CASE WHEN unique_countries > 5 THEN 10 ELSE 0 END)
     + (CASE WHEN unique_devices > 10 THEN 10 ELSE 0 END)
     + (CASE WHEN account_age_days < 7 THEN 15 ELSE 0 END) AS INTEGER) AS risk_score
FROM j
