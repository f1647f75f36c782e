WITH p AS (SELECT u.source, count(*) AS customers, CAST(sum(c.revenue) AS DECIMAL(28,2)) AS total_revenue
           FROM conversions c JOIN funnel_users u ON c.user_id = u.user_id
           WHERE c.event_type = 'paid_conversion' AND u.source IS NOT NULL GROUP BY 1),
s AS (SELECT source, count(*) AS total_signups FROM funnel_users WHERE source IS NOT NULL GROUP BY 1)
SELECT p.source, customers, total_revenue, total_signups,
  round(CAST(total_revenue::DOUBLE / total_signups AS DECIMAL(38,12)), 2)::DOUBLE AS revenue_per_signup
FROM p JOIN s ON p.source = s.source
