-- uses: chargeback_daily_summary
SELECT date,
  avg(chargeback_rate) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS chargeback_rate_7d_avg,
  avg(chargeback_rate) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS chargeback_rate_30d_avg,
  CAST(sum(total_chargebacks) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS chargebacks_7d,
  CAST(sum(net_loss) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS net_loss_30d
FROM chargeback_daily_summary
