-- uses: classify_reason_codes
SELECT r.reason_code, r.network, r.category, count(*) AS chargebacks, CAST(sum(c.amount) AS DECIMAL(28,2)) AS amount,
  count(*) FILTER (WHERE c.dispute_won) AS disputes_won,
  (count(*) FILTER (WHERE c.dispute_won))::DOUBLE / count(*) AS won_share
FROM chargebacks c JOIN classify_reason_codes r ON c.chargeback_id = r.chargeback_id
GROUP BY 1, 2, 3
