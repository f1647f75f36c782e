-- uses: txn_features, user_risk_signals
SELECT f.transaction_id, f.user_id, f.device_id, f.amount, f.currency, f.payment_method, f.country_code,
  f.created_at, txn_count_1h, txn_count_24h, amount_sum_24h, hour_of_day, is_night_transaction,
  is_weekend, is_round_amount, amount_deviation_ratio, high_velocity_1h, high_velocity_24h,
  unusual_amount, u.account_age_days, u.total_transactions AS user_total_transactions,
  u.fraud_count AS user_fraud_count, u.risk_score AS user_risk_score, u.has_fraud_history,
  u.is_new_account, l.fraud_event_id IS NOT NULL AS is_fraud, l.fraud_type, l.fraud_source,
  l.confidence_score AS fraud_confidence,
  CAST(u.risk_score + (CASE WHEN high_velocity_1h THEN 15 ELSE 0 END)
     + (CASE WHEN high_velocity_24h THEN 10 ELSE 0 END) + (CASE WHEN unusual_amount THEN 20 ELSE 0 END)
     + (CASE WHEN is_night_transaction THEN 5 ELSE 0 END) AS INTEGER) AS transaction_risk_score,
  CASE WHEN u.risk_score + (CASE WHEN high_velocity_1h THEN 15 ELSE 0 END)
          + (CASE WHEN unusual_amount THEN 20 ELSE 0 END) >= 50 THEN 'high'
       WHEN u.risk_score + (CASE WHEN high_velocity_1h THEN 15 ELSE 0 END)
          + (CASE WHEN unusual_amount THEN 20 ELSE 0 END) >= 25 THEN 'medium'
       ELSE 'low' END AS risk_tier
FROM txn_features f
LEFT JOIN user_risk_signals u ON f.user_id = u.user_id
LEFT JOIN fraud_labels l ON f.transaction_id = l.transaction_id
