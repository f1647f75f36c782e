-- uses: stg_chargebacks, stg_payments
SELECT c.chargeback_id, c.transaction_id, c.customer_id, c.transaction_date, c.chargeback_date,
  c.chargeback_date_day, c.resolution_date,
  CAST(year(c.chargeback_date) AS INTEGER) AS chargeback_year,
  CAST(month(c.chargeback_date) AS INTEGER) AS chargeback_month,
  CAST(floor((dayofyear(c.chargeback_date) + 7 - (dayofweek(c.chargeback_date) + 1)) / 7) AS INTEGER) AS chargeback_week,
  strftime(c.chargeback_date, '%Y-%m') AS chargeback_year_month,
  c.chargeback_amount, c.currency, c.reason_code, c.reason_category, c.reason_description,
  c.is_fraud_chargeback, c.payment_method, c.country_code, c.plan_name, c.was_3ds_enabled, c.was_recurring,
  p.country_risk_level, p.device_type, c.dispute_filed, c.dispute_won, c.dispute_outcome, c.chargeback_status,
  c.days_to_chargeback, c.days_to_resolution,
  CASE WHEN c.dispute_won THEN 0 ELSE c.chargeback_amount END::DECIMAL(18,2) AS net_chargeback_loss,
  CASE WHEN c.dispute_won THEN c.chargeback_amount ELSE 0 END::DECIMAL(18,2) AS recovered_amount
FROM stg_chargebacks c LEFT JOIN stg_payments p ON c.transaction_id = p.transaction_id
