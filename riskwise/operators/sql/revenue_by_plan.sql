WITH p AS (SELECT plan, count(*) AS customers, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
                  avg(revenue::DOUBLE) AS avg_revenue
           FROM conversions WHERE event_type = 'paid_conversion' GROUP BY 1)
SELECT *, round(CAST(100.0 * total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0)::DOUBLE AS DECIMAL(38,12)), 1)::DOUBLE AS revenue_share
FROM p
