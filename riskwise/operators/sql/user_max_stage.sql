WITH r AS (
  SELECT user_id, max(CASE WHEN event_type = 'welcome_email_sent' THEN 1
                           WHEN event_type = 'email_opened' AND email_type = 'welcome' THEN 2
                           WHEN event_type = 'email_clicked' AND email_type = 'welcome' THEN 3 END) AS rk
  FROM email_events GROUP BY 1
  UNION ALL
  SELECT user_id, max(CASE WHEN event_type = 'trial_started' THEN 4 WHEN event_type = 'paid_conversion' THEN 5 END)
  FROM conversions GROUP BY 1),
m AS (SELECT user_id, max(rk) AS rk FROM r GROUP BY 1)
SELECT u.user_id, signup_month, source, device, country, ab_variant,
  CASE coalesce(rk, 0) WHEN 5 THEN 'Paid' WHEN 4 THEN 'Trial' WHEN 3 THEN 'Clicked' WHEN 2 THEN 'Opened'
       WHEN 1 THEN 'Email Sent' ELSE 'Signup Only' END AS max_stage,
  CAST(coalesce(rk, 0) AS INTEGER) AS stage_rank
FROM funnel_users u LEFT JOIN m ON u.user_id = m.user_id
