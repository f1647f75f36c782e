-- uses: prepare_signups
SELECT user_id, list_filter([
  CASE WHEN split_part(email, '@', 2) IN ('tempmail.com', 'guerrillamail.com', '10minutemail.com', 'mailinator.com', 'yopmail.com') THEN 'disposable_email' END,
  CASE WHEN form_fill_time_seconds < 10 THEN 'suspicious_form_speed' END,
  CASE WHEN typing_speed_cpm > 600 THEN 'inhuman_typing_speed' END,
  CASE WHEN session_duration_seconds < 30 THEN 'very_short_session' END,
  CASE WHEN is_vpn THEN 'vpn_detected' END,
  CASE WHEN user_agent = '' OR contains(lower(user_agent), 'bot') THEN 'suspicious_user_agent' END,
  CASE WHEN claimed_country <> ip_country THEN 'country_mismatch' END,
  CASE WHEN ip_signup_count_24h > 3 THEN 'high_ip_velocity' END,
  CASE WHEN device_signup_count_24h > 2 THEN 'high_device_velocity' END], lambda x: x IS NOT NULL) AS risk_flags
FROM prepare_signups
