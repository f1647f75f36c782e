-- uses: funnel_counts
WITH b AS (SELECT *, lag(users) OVER (ORDER BY stage_order) AS prev,
                  first_value(users) OVER (ORDER BY stage_order) AS s FROM funnel_counts)
SELECT stage_order, stage, users,
  round(CAST(100.0 * users / nullif(s, 0) AS DECIMAL(38,12)), 2)::DOUBLE AS pct_of_signup,
  round(CAST(100.0 * users / nullif(prev, 0) AS DECIMAL(38,12)), 2)::DOUBLE AS stage_rate,
  coalesce(prev - users, 0) AS dropoff,
  round(CAST(100.0 * (prev - users) / nullif(prev, 0) AS DECIMAL(38,12)), 2)::DOUBLE AS dropoff_rate
FROM b
