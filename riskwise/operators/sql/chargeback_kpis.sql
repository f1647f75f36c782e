WITH p AS (SELECT count(*) AS total_transactions, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_revenue
           FROM payments WHERE transaction_date >= TIMESTAMP '2024-01-01' AND transaction_date < TIMESTAMP '2025-01-01'),
c AS (SELECT count(*) AS total_chargebacks, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS chargeback_amount,
             count(*) FILTER (WHERE dispute_filed) AS disputes_filed, count(*) FILTER (WHERE dispute_won) AS disputes_won,
             CAST(coalesce(sum(amount) FILTER (WHERE dispute_won), 0) AS DECIMAL(28,2)) AS recovered
      FROM chargebacks WHERE chargeback_date >= TIMESTAMP '2024-01-01' AND chargeback_date < TIMESTAMP '2025-01-01')
SELECT total_transactions, total_revenue, total_chargebacks, chargeback_amount,
  coalesce(100.0 * total_chargebacks / nullif(total_transactions, 0), 0)::DOUBLE AS chargeback_rate,
  coalesce(100.0 * chargeback_amount::DOUBLE / nullif(total_revenue, 0)::DOUBLE, 0)::DOUBLE AS chargeback_amount_rate,
  disputes_filed, disputes_won,
  coalesce(100.0 * disputes_won / nullif(disputes_filed, 0), 0)::DOUBLE AS dispute_win_rate,
  recovered, CAST(chargeback_amount - recovered AS DECIMAL(28,2)) AS net_loss,
  coalesce(100.0 * total_chargebacks / nullif(total_transactions, 0), 0) > 1 AS rate_alert
FROM p, c
