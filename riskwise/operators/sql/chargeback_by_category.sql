SELECT reason_category, count(*) AS chargebacks, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
  count(*)::DOUBLE / (SELECT count(*) FROM chargebacks) AS share
FROM chargebacks WHERE reason_category IS NOT NULL GROUP BY 1
