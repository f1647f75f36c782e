WITH p AS (SELECT CAST(transaction_date AS DATE) AS date, count(*) AS transactions FROM payments GROUP BY 1),
c AS (SELECT CAST(chargeback_date AS DATE) AS date, count(*) AS n, sum(amount) AS amt FROM chargebacks GROUP BY 1),
j AS (SELECT p.date, transactions, coalesce(n, 0) AS chargebacks, CAST(coalesce(amt, 0) AS DECIMAL(28,2)) AS amount,
             100.0 * coalesce(n, 0) / transactions AS chargeback_rate
      FROM p LEFT JOIN c ON p.date = c.date)
SELECT date, transactions, chargebacks, amount, chargeback_rate::DOUBLE AS chargeback_rate,
  avg(chargeback_rate) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::DOUBLE AS chargeback_rate_7d,
  avg(chargeback_rate) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) > 1 AS above_target
FROM j
