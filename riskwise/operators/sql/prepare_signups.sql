SELECT user_id, signup_timestamp, email, ip_address, coalesce(user_agent, '') AS user_agent,
  coalesce(session_duration_seconds, 60) AS session_duration_seconds, coalesce(pages_viewed, 2) AS pages_viewed,
  coalesce(form_fill_time_seconds, 60) AS form_fill_time_seconds, coalesce(mouse_movements, 100) AS mouse_movements,
  coalesce(typing_speed_cpm, 200) AS typing_speed_cpm, coalesce(screen_resolution, '1920x1080') AS screen_resolution,
  coalesce(timezone_offset, 0) AS timezone_offset, coalesce(is_vpn, false) AS is_vpn,
  coalesce(referral_source, 'direct') AS referral_source, coalesce(profile_completeness, 0.5) AS profile_completeness,
  coalesce(has_profile_photo, false) AS has_profile_photo, coalesce(bio_length, 0) AS bio_length,
  regexp_matches(split_part(email, '@', 1), '\p{Nd}') AS email_has_numbers,
  CAST(length(split_part(email, '@', 1)) AS INTEGER) AS email_length,
  coalesce(ip_signup_count_24h, 0) AS ip_signup_count_24h, coalesce(device_signup_count_24h, 0) AS device_signup_count_24h,
  coalesce(claimed_country, 'US') AS claimed_country, coalesce(ip_country, 'US') AS ip_country,
  coalesce(claimed_country, 'US') <> coalesce(ip_country, 'US') AS country_mismatch, is_fraud
FROM signups
WHERE user_id IS NOT NULL AND NOT regexp_matches(user_id, '^\s*$')
  AND email IS NOT NULL AND NOT regexp_matches(email, '^\s*$')
  AND ip_address IS NOT NULL AND NOT regexp_matches(ip_address, '^\s*$')
  AND coalesce(session_duration_seconds >= 0, true) AND coalesce(pages_viewed >= 0, true)
  AND coalesce(form_fill_time_seconds >= 0, true) AND coalesce(mouse_movements >= 0, true)
  AND coalesce(typing_speed_cpm >= 0, true) AND coalesce(ip_signup_count_24h >= 0, true)
  AND coalesce(device_signup_count_24h >= 0, true) AND coalesce(bio_length >= 0, true)
  AND coalesce(profile_completeness BETWEEN 0 AND 1, true)
