-- uses: rule_score
SELECT user_id, fraud_probability,
  CASE WHEN fraud_probability < 0.2 THEN 'low' WHEN fraud_probability < 0.5 THEN 'medium'
       WHEN fraud_probability < 0.8 THEN 'high' ELSE 'critical' END AS risk_level,
  CASE WHEN fraud_probability < 0.5 THEN 'approve' WHEN fraud_probability < 0.8 THEN 'review' ELSE 'block' END AS decision
FROM rule_score
