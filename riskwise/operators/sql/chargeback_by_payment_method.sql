SELECT payment_method, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM chargebacks WHERE payment_method IS NOT NULL GROUP BY 1
