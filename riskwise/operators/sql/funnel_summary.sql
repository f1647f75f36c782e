-- uses: segment_conversion, ab_results
WITH seg AS (SELECT dimension, value, conversion_rate FROM segment_conversion WHERE rank = 1),
v AS (SELECT ab_variant, click_rate FROM ab_results ORDER BY click_rate DESC, ab_variant LIMIT 1),
r AS (SELECT CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue, count(*) AS paying_rows
      FROM conversions WHERE event_type = 'paid_conversion')
SELECT (SELECT value FROM seg WHERE dimension = 'source') AS best_source,
  (SELECT conversion_rate FROM seg WHERE dimension = 'source') AS best_source_rate,
  (SELECT value FROM seg WHERE dimension = 'device') AS best_device,
  (SELECT conversion_rate FROM seg WHERE dimension = 'device') AS best_device_rate,
  (SELECT value FROM seg WHERE dimension = 'country') AS best_country,
  (SELECT conversion_rate FROM seg WHERE dimension = 'country') AS best_country_rate,
  (SELECT ab_variant FROM v) AS best_variant, (SELECT click_rate FROM v) AS best_variant_click_rate,
  total_revenue, paying_rows,
  round(CAST(total_revenue::DOUBLE / nullif(paying_rows, 0) AS DECIMAL(38,12)), 2)::DOUBLE AS arpu
FROM r
