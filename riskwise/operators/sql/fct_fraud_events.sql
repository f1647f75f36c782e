SELECT l.fraud_event_id, l.transaction_id, l.user_id, l.fraud_type, l.fraud_source, l.confidence_score,
  l.is_confirmed, l.reviewed_by, l.notes, l.detected_at, l.confirmed_at,
  CAST(trunc(epoch_us(l.detected_at - t.created_at) / 3600000000.0) AS BIGINT) AS detection_latency_hours,
  t.amount AS transaction_amount, t.currency, t.payment_method, t.country_code, t.created_at AS transaction_at,
  u.account_status, u.is_verified, u.signup_source, u.created_at AS user_registered_at,
  CAST(CAST(t.created_at AS DATE) - CAST(u.created_at AS DATE) AS INTEGER) AS account_age_at_fraud,
  CAST(l.detected_at AS DATE) AS detected_date,
  CAST(month(l.detected_at) AS INTEGER) AS detected_month,
  CAST(year(l.detected_at) AS INTEGER) AS detected_year
FROM fraud_labels l
LEFT JOIN (SELECT * FROM fraud_transactions WHERE transaction_id IS NOT NULL) t ON l.transaction_id = t.transaction_id
LEFT JOIN (SELECT * FROM fraud_users WHERE user_id IS NOT NULL) u ON l.user_id = u.user_id
