-- uses: signup_feature_pool
SELECT user_id, f_country_mismatch AS country_mismatch, is_high_risk_country FROM signup_feature_pool
