-- uses: stg_transactions, user_risk_signals
WITH edges AS (
  SELECT device_id, user_id, count(*) AS txns FROM stg_transactions
  WHERE device_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2),
users AS (
  SELECT user_id, max(risk_score) AS score, bool_or(coalesce(has_fraud_history, false)) AS fraud
  FROM user_risk_signals GROUP BY 1),
e AS (
  SELECT e.device_id, e.txns, u.score, u.fraud,
    CASE WHEN u.score >= 50 THEN 'high' WHEN u.score >= 25 THEN 'medium' WHEN u.score IS NOT NULL THEN 'low' END AS tier
  FROM edges e LEFT JOIN users u ON e.user_id = u.user_id),
d AS (
  SELECT device_id, count(*) AS users, sum(txns) AS transactions,
    count(*) FILTER (WHERE tier = 'high') AS high_risk_users,
    count(*) FILTER (WHERE tier = 'medium') AS medium_risk_users,
    count(*) FILTER (WHERE tier = 'low') AS low_risk_users,
    count(*) FILTER (WHERE score IS NULL) AS unrated_users,
    count(*) FILTER (WHERE fraud) AS fraud_history_users,
    max(score) AS max_user_risk_score
  FROM e GROUP BY 1)
SELECT *, ((high_risk_users + medium_risk_users)::DOUBLE / users)::DOUBLE AS risky_user_share
FROM d WHERE users >= 2
