-- uses: prepare_signups, rule_score
SELECT r.user_id, r.fraud_probability AS score, CASE WHEN p.is_fraud THEN 1 ELSE 0 END AS label
FROM rule_score r JOIN prepare_signups p ON r.user_id = p.user_id WHERE p.is_fraud IS NOT NULL
