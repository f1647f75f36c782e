-- uses: fct_transactions
SELECT country_code, count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS fraud_transactions,
  (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate, avg(transaction_risk_score::DOUBLE) AS avg_risk_score
FROM fct_transactions GROUP BY 1
