-- uses: classify_reason_codes
WITH codes AS (SELECT DISTINCT reason_code, network, category FROM classify_reason_codes),
m AS (
  SELECT CAST(date_trunc('month', c.chargeback_date) AS DATE) AS month, r.reason_code, r.network, r.category,
    count(*) AS chargebacks, CAST(sum(c.amount) AS DECIMAL(28,2)) AS amount,
    count(*) FILTER (WHERE c.dispute_won) AS disputes_won
  FROM chargebacks c JOIN codes r ON trim(c.reason_code) IS NOT DISTINCT FROM r.reason_code
  GROUP BY 1, 2, 3, 4)
SELECT *, (chargebacks::DOUBLE / sum(chargebacks) OVER (PARTITION BY month))::DOUBLE AS month_share FROM m
