-- uses: user_max_stage
WITH r AS (SELECT 'source' AS dimension, source AS value, stage_rank FROM user_max_stage
           UNION ALL SELECT 'device', device, stage_rank FROM user_max_stage
           UNION ALL SELECT 'country', country, stage_rank FROM user_max_stage),
t AS (SELECT dimension, value, count(*) AS total_users, count(*) FILTER (WHERE stage_rank >= 2) AS opened,
             count(*) FILTER (WHERE stage_rank >= 3) AS clicked, count(*) FILTER (WHERE stage_rank = 5) AS converted
      FROM r WHERE value IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, round(CAST(100.0 * opened / total_users AS DECIMAL(38,12)), 2)::DOUBLE AS open_rate,
        round(CAST(100.0 * clicked / total_users AS DECIMAL(38,12)), 2)::DOUBLE AS click_rate,
        round(CAST(100.0 * converted / total_users AS DECIMAL(38,12)), 2)::DOUBLE AS conversion_rate FROM t)
SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY conversion_rate DESC, value) AS INTEGER) AS rank FROM s
