-- uses: signup_feature_pool
SELECT user_id, f_email_length AS email_length, is_disposable_email, email_entropy, email_digit_ratio,
  email_special_char_count, has_numeric_suffix, is_common_email_provider, session_duration_seconds, pages_viewed,
  form_fill_time_seconds, mouse_movements, typing_speed_cpm, pages_per_minute, form_fill_speed, mouse_density,
  typing_speed_category, inhuman_typing_speed, low_engagement, f_is_vpn AS is_vpn, is_bot_user_agent, is_mobile,
  has_empty_user_agent, profile_completeness, f_has_profile_photo AS has_profile_photo, bio_length, signup_hour,
  signup_day_of_week, is_weekend, is_night_signup, f_country_mismatch AS country_mismatch, is_high_risk_country,
  ip_signup_count_24h, device_signup_count_24h, high_ip_velocity, high_device_velocity, velocity_score,
  email_risk_score, behavior_risk_score, device_risk_score, geo_risk_score,
  email_risk_score + behavior_risk_score + device_risk_score + geo_risk_score + velocity_score AS total_risk_score,
  CAST(CASE WHEN is_fraud THEN 1 WHEN NOT is_fraud THEN 0 END AS INTEGER) AS is_fraud
FROM signup_feature_pool
