WITH p AS (SELECT country, count(*) AS transactions FROM payments WHERE country IS NOT NULL GROUP BY 1),
c AS (SELECT country, count(*) AS n FROM chargebacks WHERE country IS NOT NULL GROUP BY 1),
j AS (SELECT p.country, transactions, coalesce(n, 0) AS chargebacks, 100.0 * coalesce(n, 0) / transactions AS rate
      FROM p LEFT JOIN c ON p.country = c.country)
SELECT CAST(row_number() OVER (ORDER BY chargebacks DESC, country) AS INTEGER) AS rank, country, transactions, chargebacks,
  rate::DOUBLE AS rate
FROM j ORDER BY chargebacks DESC, country LIMIT 5
