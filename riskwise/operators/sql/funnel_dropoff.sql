-- uses: funnel_conversion
WITH n(stage_order, short_name) AS (VALUES (1, 'Signup'), (2, 'Email Sent'), (3, 'Opened'), (4, 'Clicked'),
  (5, 'Trial'), (6, 'Paid')),
l AS (SELECT c.stage_order, p.short_name || ' → ' || n.short_name AS transition, dropoff, dropoff_rate
      FROM funnel_conversion c JOIN n ON n.stage_order = c.stage_order
      JOIN n p ON p.stage_order = c.stage_order - 1
      WHERE c.stage_order >= 2 AND dropoff > 0)
SELECT *, row_number() OVER (ORDER BY dropoff DESC, stage_order) = 1 AS is_largest FROM l
