-- uses: value_tier_facts
SELECT CAST(created_at AS DATE) AS date, user_country, value_tier, count(*) AS transaction_count,
  CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount, avg(amount::DOUBLE) AS avg_amount
FROM value_tier_facts GROUP BY 1, 2, 3
