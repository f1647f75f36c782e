-- uses: fct_chargebacks, stg_payments
WITH p AS (SELECT transaction_date_day AS date, count(*) AS total_transactions,
                  CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue,
                  avg(CASE WHEN is_3ds_enabled THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_3ds,
                  count(DISTINCT customer_id) AS unique_customers
           FROM stg_payments GROUP BY 1),
c AS (SELECT chargeback_date_day AS date, count(*) AS total_chargebacks,
             sum(chargeback_amount) AS chargeback_amount, sum(net_chargeback_loss) AS net_loss,
             sum(recovered_amount) AS recovered,
             count(*) FILTER (WHERE lower(reason_category) = 'fraud') AS fraud_chargebacks,
             count(*) FILTER (WHERE lower(reason_category) = 'service') AS service_chargebacks,
             count(*) FILTER (WHERE lower(reason_category) = 'authorization') AS auth_chargebacks,
             count(*) FILTER (WHERE lower(reason_category) = 'processing') AS processing_chargebacks,
             count(*) FILTER (WHERE dispute_filed) AS disputes_filed,
             count(*) FILTER (WHERE dispute_won) AS disputes_won,
             count(*) FILTER (WHERE NOT dispute_won) AS disputes_lost,
             avg(days_to_chargeback)::DOUBLE AS avg_days_to_chargeback,
             avg(chargeback_amount::DOUBLE) AS avg_chargeback_amount
      FROM fct_chargebacks GROUP BY 1),
j AS (SELECT p.date, total_transactions, total_revenue, pct_3ds, unique_customers,
        coalesce(total_chargebacks, 0) AS total_chargebacks,
        CAST(coalesce(chargeback_amount, 0) AS DECIMAL(28,2)) AS chargeback_amount,
        CAST(coalesce(net_loss, 0) AS DECIMAL(28,2)) AS net_loss,
        CAST(coalesce(recovered, 0) AS DECIMAL(28,2)) AS recovered,
        coalesce(fraud_chargebacks, 0) AS fraud_chargebacks, coalesce(service_chargebacks, 0) AS service_chargebacks,
        coalesce(auth_chargebacks, 0) AS auth_chargebacks, coalesce(processing_chargebacks, 0) AS processing_chargebacks,
        coalesce(disputes_filed, 0) AS disputes_filed, coalesce(disputes_won, 0) AS disputes_won,
        coalesce(disputes_lost, 0) AS disputes_lost, avg_days_to_chargeback, avg_chargeback_amount
      FROM p LEFT JOIN c ON p.date = c.date)
SELECT *, total_chargebacks::DOUBLE / nullif(total_transactions, 0) AS chargeback_rate,
  chargeback_amount::DOUBLE / nullif(total_revenue, 0)::DOUBLE AS chargeback_amount_rate,
  disputes_won::DOUBLE / nullif(disputes_filed, 0) AS dispute_win_rate,
  fraud_chargebacks::DOUBLE / nullif(total_chargebacks, 0) AS fraud_chargeback_pct
FROM j
