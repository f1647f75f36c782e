-- uses: ab_results
WITH c AS (SELECT clicked::DOUBLE AS c1, total_users::DOUBLE AS n1 FROM ab_results WHERE ab_variant = 'control'),
b AS (SELECT v.ab_variant, c1 / n1 AS p1, v.clicked::DOUBLE / v.total_users AS p2, n1, v.total_users::DOUBLE AS n2,
             (c1 + v.clicked) / (n1 + v.total_users) AS pp
      FROM ab_results v, c WHERE v.ab_variant <> 'control'),
z AS (SELECT *, sqrt(pp * (1 - pp) * (1 / n1 + 1 / n2)) AS se FROM b),
zz AS (SELECT *, CASE WHEN se = 0 THEN 0.0 ELSE (p2 - p1) / se END AS z_score FROM z),
-- Simpson's rule over twelve standard deviations beyond |z|
phi AS (SELECT *, 1.0 - list_sum([(CASE WHEN i IN (0, 4000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)
          * exp(-power(abs(z_score) + i * 0.003, 2) / 2) FOR i IN range(0, 4001)]) * 0.001 / sqrt(2 * pi())
          AS cdf FROM zz)
SELECT ab_variant, p1 AS control_rate, p2 AS variant_rate,
  CASE WHEN p1 = 0 THEN 0.0 ELSE 100.0 * (p2 - p1) / p1 END AS lift, z_score,
  2.0 * (1.0 - cdf) AS p_value, 2.0 * (1.0 - cdf) < 0.05 AS significant,
  100.0 * ((p2 - p1) - 1.96 * sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2)) AS ci_lower,
  100.0 * ((p2 - p1) + 1.96 * sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2)) AS ci_upper
FROM phi
