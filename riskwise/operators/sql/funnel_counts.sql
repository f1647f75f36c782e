WITH s(stage_order, stage) AS (VALUES (1, '1. Signup'), (2, '2. Email Sent'), (3, '3. Email Opened'),
  (4, '4. Link Clicked'), (5, '5. Trial Started'), (6, '6. Paid Conversion')),
c AS (
  SELECT 1 AS stage_order, count(*) AS users FROM funnel_users
  UNION ALL SELECT 2, count(DISTINCT user_id) FROM email_events WHERE event_type = 'welcome_email_sent'
  UNION ALL SELECT 3, count(DISTINCT user_id) FROM email_events WHERE event_type = 'email_opened' AND email_type = 'welcome'
  UNION ALL SELECT 4, count(DISTINCT user_id) FROM email_events WHERE event_type = 'email_clicked' AND email_type = 'welcome'
  UNION ALL SELECT 5, count(DISTINCT user_id) FROM conversions WHERE event_type = 'trial_started'
  UNION ALL SELECT 6, count(DISTINCT user_id) FROM conversions WHERE event_type = 'paid_conversion')
SELECT CAST(s.stage_order AS INTEGER) AS stage_order, stage, coalesce(users, 0) AS users
FROM s LEFT JOIN c USING (stage_order)
