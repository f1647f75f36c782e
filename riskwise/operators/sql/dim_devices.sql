WITH d AS (SELECT * FROM devices WHERE device_id IS NOT NULL),
t AS (SELECT * FROM fraud_transactions WHERE transaction_id IS NOT NULL),
s AS (SELECT device_id, count(*) AS transaction_count, count(DISTINCT user_id) AS unique_users,
             sum(amount) AS total_amount, min(created_at) AS first_transaction_at,
             max(created_at) AS last_transaction_at
      FROM t WHERE device_id IS NOT NULL GROUP BY device_id),
f AS (SELECT t.device_id, count(*) AS fraud_count
      FROM t JOIN fraud_labels l ON t.transaction_id = l.transaction_id AND l.is_confirmed
      WHERE t.device_id IS NOT NULL GROUP BY t.device_id),
j AS (SELECT d.*, coalesce(transaction_count, 0) AS transaction_count, coalesce(unique_users, 0) AS unique_users,
             CAST(coalesce(total_amount, 0) AS DECIMAL(18,2)) AS total_amount,
             first_transaction_at, last_transaction_at, coalesce(fraud_count, 0) AS fraud_count
      FROM d LEFT JOIN s USING (device_id) LEFT JOIN f USING (device_id))
SELECT device_id, device_fingerprint, device_type, os_name, os_version, browser_name, browser_version,
  is_emulator, is_rooted, timezone, language, first_seen_at, last_seen_at, transaction_count, unique_users,
  total_amount, first_transaction_at, last_transaction_at, fraud_count,
  unique_users > 3 AS shared_device, fraud_count > 0 AS has_fraud_history,
  CAST(greatest(0, least(100, 100 - (CASE WHEN is_emulator THEN 40 ELSE 0 END)
       - (CASE WHEN is_rooted THEN 30 ELSE 0 END) - (CASE WHEN unique_users > 3 THEN 20 ELSE 0 END)
       - 10 * fraud_count)) AS INTEGER) AS trust_score,
  CASE WHEN is_emulator OR fraud_count > 0 THEN 'untrusted'
       WHEN is_rooted OR unique_users > 3 THEN 'suspicious'
       WHEN transaction_count > 10 AND fraud_count = 0 THEN 'trusted'
       ELSE 'unknown' END AS trust_tier
FROM j
