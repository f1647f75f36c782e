-- uses: rule_scored_labelled
WITH p AS (SELECT score FROM rule_scored_labelled WHERE label = 1), n AS (SELECT score FROM rule_scored_labelled WHERE label = 0)
SELECT CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0 THEN
  (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) FROM p, n)
  / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n))::DOUBLE END AS auc,
  (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives
