-- uses: stage_recent_transactions
SELECT transaction_id, user_id, amount, currency,
  CASE WHEN amount > 1000 THEN 'high_value' WHEN amount > 100 THEN 'medium_value' ELSE 'low_value' END AS value_tier,
  status, created_at, user_email, user_country, TIMESTAMP '2025-01-01 00:00:00' AS _etl_loaded_at
FROM stage_recent_transactions
