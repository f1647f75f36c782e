-- uses: user_risk_signals
SELECT *,
  CASE WHEN risk_score >= 50 THEN 'high' WHEN risk_score >= 25 THEN 'medium' ELSE 'low' END AS risk_tier,
  CASE WHEN confirmed_fraud_count > 0 THEN 'fraudster'
       WHEN risk_score >= 50 THEN 'high_risk'
       WHEN is_new_account AND risk_score >= 25 THEN 'suspicious_new'
       WHEN total_transactions > 100 AND fraud_count = 0 THEN 'trusted'
       ELSE 'standard' END AS user_segment
FROM user_risk_signals
