-- uses: rule_scored_labelled
WITH t AS (SELECT DISTINCT score AS threshold FROM rule_scored_labelled),
c AS (SELECT threshold,
        (SELECT count(*) FILTER (WHERE label = 1) FROM rule_scored_labelled WHERE score >= threshold) AS tp,
        (SELECT count(*) FROM rule_scored_labelled WHERE score >= threshold) AS predicted,
        (SELECT count(*) FILTER (WHERE label = 1) FROM rule_scored_labelled) AS P FROM t),
r AS (SELECT threshold, tp::DOUBLE / predicted AS precision, tp::DOUBLE / nullif(P, 0) AS recall FROM c),
s AS (SELECT *, recall - coalesce(lag(recall) OVER (ORDER BY threshold DESC), 0) AS step FROM r)
SELECT threshold, precision, recall, sum(step * precision) OVER () AS average_precision FROM s
