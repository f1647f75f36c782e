SELECT transaction_id, customer_id, transaction_date, CAST(transaction_date AS DATE) AS transaction_date_day,
  amount, upper(currency) AS currency, lower(plan) AS plan_name, lower(payment_method) AS payment_method,
  upper(country) AS country_code, coalesce(is_3ds, false) AS is_3ds_enabled,
  coalesce(is_recurring, false) AS is_recurring, lower(device_type) AS device_type,
  coalesce(is_chargeback, false) AS has_chargeback,
  CAST(hour(transaction_date) AS INTEGER) AS transaction_hour,
  CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS transaction_day_of_week,
  CAST(month(transaction_date) AS INTEGER) AS transaction_month,
  CASE WHEN country IN ('NG', 'PK', 'RU') THEN 'high' WHEN country IN ('BR', 'IN') THEN 'medium'
       ELSE 'low' END AS country_risk_level
FROM payments
