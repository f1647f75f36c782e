WITH d AS (SELECT transaction_id, count(*) AS n FROM fraud_transactions GROUP BY 1 HAVING count(*) > 1)
SELECT count(*) AS duplicated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows,
  CASE WHEN count(*) = 0 THEN 'passed' ELSE 'failed' END AS status FROM d
