WITH p AS (SELECT CAST(transaction_date AS DATE) AS date, count(*) AS total_transactions,
                  CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue,
                  avg(CASE WHEN is_3ds THEN 1.0 WHEN NOT is_3ds THEN 0.0 END)::DOUBLE AS pct_3ds
           FROM payments GROUP BY 1),
c AS (SELECT CAST(chargeback_date AS DATE) AS date, count(*) AS n, sum(amount) AS amt FROM chargebacks GROUP BY 1),
j AS (SELECT p.date, total_transactions, total_revenue, pct_3ds, coalesce(n, 0) AS total_chargebacks,
             CAST(coalesce(amt, 0) AS DECIMAL(28,2)) AS chargeback_amount
      FROM p LEFT JOIN c ON p.date = c.date)
SELECT *, total_chargebacks::DOUBLE / total_transactions AS chargeback_rate,
  chargeback_amount::DOUBLE / nullif(total_revenue, 0)::DOUBLE AS chargeback_amount_rate,
  avg(total_chargebacks::DOUBLE / total_transactions) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS chargeback_rate_7d,
  CAST(sum(total_revenue) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS revenue_7d
FROM j
