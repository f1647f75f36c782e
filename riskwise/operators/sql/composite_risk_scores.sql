-- uses: signup_feature_pool
SELECT user_id, email_risk_score, behavior_risk_score, device_risk_score, geo_risk_score,
  email_risk_score + behavior_risk_score + device_risk_score + geo_risk_score + velocity_score AS total_risk_score
FROM signup_feature_pool
