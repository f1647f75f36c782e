-- uses: prepare_signups
WITH p AS (SELECT user_id, CAST(least(100,
    (CASE WHEN split_part(email, '@', 2) IN ('tempmail.com', 'guerrillamail.com', '10minutemail.com', 'mailinator.com') THEN 30 ELSE 0 END)
  + (CASE WHEN form_fill_time_seconds < 10 THEN 20 ELSE 0 END) + (CASE WHEN typing_speed_cpm > 600 THEN 20 ELSE 0 END)
  + (CASE WHEN session_duration_seconds < 30 THEN 10 ELSE 0 END) + (CASE WHEN is_vpn THEN 15 ELSE 0 END)
  + (CASE WHEN user_agent = '' THEN 10 ELSE 0 END) + (CASE WHEN ip_signup_count_24h > 3 THEN 20 ELSE 0 END)
  + (CASE WHEN device_signup_count_24h > 2 THEN 15 ELSE 0 END) + (CASE WHEN claimed_country <> ip_country THEN 15 ELSE 0 END))
  AS INTEGER) AS points FROM prepare_signups)
SELECT user_id, points, points / 100.0::DOUBLE AS fraud_probability FROM p
