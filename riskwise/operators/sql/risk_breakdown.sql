-- uses: prepare_signups
SELECT user_id,
  CASE WHEN contains(email, 'tempmail') OR contains(email, 'mailinator') THEN 0.8 ELSE 0.0 END AS email_risk,
  ((CASE WHEN form_fill_time_seconds < 10 THEN 30 ELSE 0 END) + (CASE WHEN typing_speed_cpm > 600 THEN 40 ELSE 0 END)) / 100.0 AS behavior_risk,
  CASE WHEN is_vpn THEN 0.3 ELSE 0.0 END AS device_risk,
  CASE WHEN claimed_country <> ip_country THEN 0.4 ELSE 0.0 END AS geo_risk,
  least(100, 20 * ip_signup_count_24h + 30 * device_signup_count_24h) / 100.0 AS velocity_risk
FROM prepare_signups
