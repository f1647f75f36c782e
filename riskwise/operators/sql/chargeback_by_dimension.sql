-- uses: fct_chargebacks
WITH r AS (
  SELECT 'country' AS dimension, country_code AS dimension_value, * FROM fct_chargebacks
  UNION ALL SELECT 'payment_method', payment_method, * FROM fct_chargebacks
  UNION ALL SELECT 'plan', plan_name, * FROM fct_chargebacks
  UNION ALL SELECT 'reason_category', reason_category, * FROM fct_chargebacks
  UNION ALL SELECT '3ds_enabled', CASE WHEN was_3ds_enabled THEN 'true' ELSE 'false' END, * FROM fct_chargebacks
  UNION ALL SELECT 'risk_level', country_risk_level, * FROM fct_chargebacks)
SELECT dimension, dimension_value, count(*) AS total_chargebacks,
  CAST(sum(chargeback_amount) AS DECIMAL(28,2)) AS total_amount,
  CAST(sum(net_chargeback_loss) AS DECIMAL(28,2)) AS net_loss,
  round(100.0 * count(*) FILTER (WHERE is_fraud_chargeback = 1) / count(*), 1)::DOUBLE AS fraud_pct,
  round(100.0 * count(*) FILTER (WHERE dispute_won) / count(*), 1)::DOUBLE AS dispute_win_rate_pct
FROM r GROUP BY 1, 2
