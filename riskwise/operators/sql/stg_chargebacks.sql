SELECT chargeback_id, transaction_id, customer_id, transaction_date, chargeback_date,
  CAST(chargeback_date AS DATE) AS chargeback_date_day, resolution_date, amount AS chargeback_amount,
  upper(currency) AS currency, reason_code, lower(reason_category) AS reason_category, reason_description,
  lower(payment_method) AS payment_method, upper(country) AS country_code, lower(plan) AS plan_name,
  coalesce(is_3ds, false) AS was_3ds_enabled, coalesce(is_recurring, false) AS was_recurring,
  coalesce(dispute_filed, false) AS dispute_filed, dispute_won, lower(status) AS chargeback_status,
  CAST(CAST(chargeback_date AS DATE) - CAST(transaction_date AS DATE) AS INTEGER) AS days_to_chargeback,
  CAST(CAST(resolution_date AS DATE) - CAST(chargeback_date AS DATE) AS INTEGER) AS days_to_resolution,
  CASE WHEN reason_category = 'fraud' THEN 1 ELSE 0 END AS is_fraud_chargeback,
  CASE WHEN dispute_won THEN 'won' WHEN NOT dispute_won THEN 'lost'
       WHEN coalesce(dispute_filed, false) THEN 'pending' ELSE 'not_disputed' END AS dispute_outcome
FROM chargebacks
