-- uses: rule_scored_labelled
WITH c AS (SELECT count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn, count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn,
             count(*) AS total_rows, count(*) FILTER (WHERE label = 1) AS fraud_rows FROM rule_scored_labelled)
SELECT tp, fp, tn, fn, coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall, coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
  total_rows, fraud_rows FROM c
