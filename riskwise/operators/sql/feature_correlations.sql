-- uses: signup_features
WITH l AS (
  SELECT 'email_length' AS feature, CAST(email_length AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'is_disposable_email' AS feature, CAST(is_disposable_email AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'email_entropy' AS feature, CAST(email_entropy AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'email_digit_ratio' AS feature, CAST(email_digit_ratio AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'email_special_char_count' AS feature, CAST(email_special_char_count AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'has_numeric_suffix' AS feature, CAST(has_numeric_suffix AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'is_common_email_provider' AS feature, CAST(is_common_email_provider AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'session_duration_seconds' AS feature, CAST(session_duration_seconds AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'pages_viewed' AS feature, CAST(pages_viewed AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'form_fill_time_seconds' AS feature, CAST(form_fill_time_seconds AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'mouse_movements' AS feature, CAST(mouse_movements AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'typing_speed_cpm' AS feature, CAST(typing_speed_cpm AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'pages_per_minute' AS feature, CAST(pages_per_minute AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'form_fill_speed' AS feature, CAST(form_fill_speed AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'mouse_density' AS feature, CAST(mouse_density AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'typing_speed_category' AS feature, CAST(typing_speed_category AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'inhuman_typing_speed' AS feature, CAST(inhuman_typing_speed AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'low_engagement' AS feature, CAST(low_engagement AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'is_vpn' AS feature, CAST(is_vpn AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'is_bot_user_agent' AS feature, CAST(is_bot_user_agent AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'is_mobile' AS feature, CAST(is_mobile AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'has_empty_user_agent' AS feature, CAST(has_empty_user_agent AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'profile_completeness' AS feature, CAST(profile_completeness AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'has_profile_photo' AS feature, CAST(has_profile_photo AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'bio_length' AS feature, CAST(bio_length AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'signup_hour' AS feature, CAST(signup_hour AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'signup_day_of_week' AS feature, CAST(signup_day_of_week AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'is_weekend' AS feature, CAST(is_weekend AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'is_night_signup' AS feature, CAST(is_night_signup AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'country_mismatch' AS feature, CAST(country_mismatch AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'is_high_risk_country' AS feature, CAST(is_high_risk_country AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'ip_signup_count_24h' AS feature, CAST(ip_signup_count_24h AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'device_signup_count_24h' AS feature, CAST(device_signup_count_24h AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'high_ip_velocity' AS feature, CAST(high_ip_velocity AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'high_device_velocity' AS feature, CAST(high_device_velocity AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'velocity_score' AS feature, CAST(velocity_score AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'email_risk_score' AS feature, CAST(email_risk_score AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'behavior_risk_score' AS feature, CAST(behavior_risk_score AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'device_risk_score' AS feature, CAST(device_risk_score AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'geo_risk_score' AS feature, CAST(geo_risk_score AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL
  UNION ALL SELECT 'total_risk_score' AS feature, CAST(total_risk_score AS DOUBLE) AS x, CAST(is_fraud AS DOUBLE) AS y FROM signup_features WHERE is_fraud IS NOT NULL),
s AS (SELECT feature, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS correlation FROM l GROUP BY feature)
SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature) AS INTEGER) AS rank, feature, correlation
FROM s ORDER BY abs(correlation) DESC NULLS LAST, feature LIMIT 15
