-- uses: fct_transactions
SELECT count(*) AS transactions,
  count(*) FILTER (WHERE is_fraud) AS fraud_transactions,
  count(*) FILTER (WHERE is_fraud) / nullif(count(*), 0)::DOUBLE AS fraud_rate,
  count(*) FILTER (WHERE fraud_type = 'chargeback') / nullif(count(*), 0)::DOUBLE AS chargeback_rate,
  count(*) FILTER (WHERE risk_tier = 'high' AND NOT is_fraud)
    / nullif(count(*) FILTER (WHERE NOT is_fraud), 0)::DOUBLE AS false_positive_rate,
  count(*) FILTER (WHERE is_fraud AND fraud_source IN ('rule', 'ml_model'))
    / nullif(count(*) FILTER (WHERE is_fraud), 0)::DOUBLE AS detection_rate
FROM fct_transactions
