-- uses: chargeback_kpis
WITH cov AS (SELECT coalesce(100.0 * count(*) FILTER (WHERE is_3ds) / nullif(count(*), 0), 0)::DOUBLE AS v
             FROM payments WHERE transaction_date >= TIMESTAMP '2024-01-01' AND transaction_date < TIMESTAMP '2025-01-01')
SELECT 'chargeback_rate' AS metric, chargeback_rate AS value, 1.0::DOUBLE AS threshold, chargeback_rate < 1 AS passed FROM chargeback_kpis
UNION ALL SELECT 'chargeback_amount_rate', chargeback_amount_rate, 0.5, chargeback_amount_rate < 0.5 FROM chargeback_kpis
UNION ALL SELECT 'dispute_win_rate', dispute_win_rate, 50.0, dispute_win_rate > 50 FROM chargeback_kpis
UNION ALL SELECT 'coverage_3ds', v, 70.0, v > 70 FROM cov
