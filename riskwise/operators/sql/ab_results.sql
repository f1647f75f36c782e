-- uses: user_max_stage
WITH t AS (SELECT ab_variant, count(*) AS total_users, count(*) FILTER (WHERE stage_rank >= 2) AS opened,
             count(*) FILTER (WHERE stage_rank >= 3) AS clicked, count(*) FILTER (WHERE stage_rank = 5) AS converted
           FROM user_max_stage WHERE ab_variant IS NOT NULL GROUP BY 1)
SELECT *, round(CAST(100.0 * opened / total_users AS DECIMAL(38,12)), 2)::DOUBLE AS open_rate,
  round(CAST(100.0 * clicked / total_users AS DECIMAL(38,12)), 2)::DOUBLE AS click_rate,
  round(CAST(100.0 * converted / total_users AS DECIMAL(38,12)), 2)::DOUBLE AS conversion_rate
FROM t
