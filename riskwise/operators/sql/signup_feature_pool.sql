-- uses: prepare_signups
WITH p AS (SELECT *, split_part(email, '@', 1) AS lp, split_part(email, '@', 2) AS dom FROM prepare_signups),
e AS (SELECT *,
  CAST(length(lp) AS INTEGER) AS f_email_length,
  CASE WHEN dom IN ('tempmail.com', 'guerrillamail.com', '10minutemail.com', 'mailinator.com', 'yopmail.com',
       'throwaway.email', 'fakeinbox.com', 'trashmail.com', 'temp-mail.org') THEN 1 ELSE 0 END AS is_disposable_email,
  (SELECT coalesce(-sum(c / length(lp) * log2(c / length(lp))), 0.0)
     FROM (SELECT count(*)::DOUBLE AS c FROM unnest(regexp_extract_all(lp, '(?s).')) AS t(ch) GROUP BY ch)) AS email_entropy,
  CASE WHEN length(lp) > 0 THEN len(regexp_extract_all(lp, '\p{Nd}'))::DOUBLE / length(lp) ELSE 0.0 END AS email_digit_ratio,
  CAST(len(regexp_extract_all(lp, '[^\p{L}\p{Nd}]')) AS INTEGER) AS email_special_char_count,
  CASE WHEN regexp_matches(lp, '\p{Nd}$') THEN 1 ELSE 0 END AS has_numeric_suffix,
  CASE WHEN dom IN ('gmail.com', 'yahoo.com', 'outlook.com', 'hotmail.com', 'icloud.com') THEN 1 ELSE 0 END AS is_common_email_provider,
  pages_viewed / (session_duration_seconds / 60.0 + 0.01) AS pages_per_minute,
  CASE WHEN form_fill_time_seconds < 10 THEN 1 ELSE 0 END AS form_fill_speed,
  mouse_movements / (session_duration_seconds + 0.01) AS mouse_density,
  CASE WHEN typing_speed_cpm <= 200 THEN 0 WHEN typing_speed_cpm <= 400 THEN 1 WHEN typing_speed_cpm <= 600 THEN 2 ELSE 3 END AS typing_speed_category,
  CASE WHEN typing_speed_cpm > 600 THEN 1 ELSE 0 END AS inhuman_typing_speed,
  CASE WHEN session_duration_seconds < 30 OR pages_viewed < 2 OR mouse_movements < 50 THEN 1 ELSE 0 END AS low_engagement,
  CASE WHEN is_vpn THEN 1 ELSE 0 END AS f_is_vpn,
  CASE WHEN regexp_matches(lower(user_agent), 'bot|crawler|spider|scraper|python-requests|curl|wget|selenium|headless|phantom') THEN 1 ELSE 0 END AS is_bot_user_agent,
  CASE WHEN regexp_matches(lower(user_agent), 'iphone|android|mobile') THEN 1 ELSE 0 END AS is_mobile,
  CASE WHEN user_agent = '' THEN 1 ELSE 0 END AS has_empty_user_agent,
  CASE WHEN screen_resolution IN ('1920x1080', '1366x768', '1440x900', '2560x1440', '1536x864') THEN 0 ELSE 1 END AS uncommon_resolution,
  CASE WHEN has_profile_photo THEN 1 ELSE 0 END AS f_has_profile_photo,
  CAST(hour(signup_timestamp) AS INTEGER) AS signup_hour,
  CAST(isodow(signup_timestamp) - 1 AS INTEGER) AS signup_day_of_week,
  CASE WHEN isodow(signup_timestamp) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN hour(signup_timestamp) BETWEEN 1 AND 5 THEN 1 ELSE 0 END AS is_night_signup,
  CASE WHEN country_mismatch THEN 1 ELSE 0 END AS f_country_mismatch,
  CASE WHEN ip_country IN ('NG', 'PK', 'BD', 'VN', 'ID', 'GH', 'KE') THEN 1 ELSE 0 END AS is_high_risk_country,
  CASE WHEN ip_signup_count_24h > 3 THEN 1 ELSE 0 END AS high_ip_velocity,
  CASE WHEN device_signup_count_24h > 2 THEN 1 ELSE 0 END AS high_device_velocity,
  CAST(ip_signup_count_24h + 2 * device_signup_count_24h AS INTEGER) AS velocity_score
  FROM p)
SELECT *,
  3 * is_disposable_email + 0.5 * email_entropy + 2 * email_digit_ratio + (1 - is_common_email_provider) AS email_risk_score,
  CAST(2 * form_fill_speed + 3 * inhuman_typing_speed + 2 * low_engagement AS INTEGER) AS behavior_risk_score,
  CAST(2 * f_is_vpn + 3 * is_bot_user_agent + 2 * has_empty_user_agent AS INTEGER) AS device_risk_score,
  CAST(2 * f_country_mismatch + is_high_risk_country AS DOUBLE) AS geo_risk_score
FROM e
