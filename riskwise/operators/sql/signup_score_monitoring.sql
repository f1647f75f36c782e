-- uses: risk_decision
WITH scored AS (
    SELECT strftime(s.signup_timestamp, '%Y-%m') AS month, s.is_fraud, fraud_probability AS p, decision
    FROM risk_decision JOIN signups s USING (user_id)
), shares AS (
    SELECT month, x, avg(CASE WHEN p <= x THEN 1.0 ELSE 0.0 END) AS share
    FROM scored, (SELECT DISTINCT p AS x FROM scored) GROUP BY ALL
), shifts AS (
    SELECT a.month, max(abs(a.share - b.share)) AS score_shift
    FROM shares a JOIN shares b ON a.x = b.x AND b.month = (SELECT min(month) FROM scored) GROUP BY ALL
)
SELECT month, count(*) AS signups, avg(p) AS mean_probability, count_if(decision = 'approve') AS approved,
       count_if(decision = 'review') AS reviewed, count_if(decision = 'block') AS blocked,
       count_if(decision = 'block' AND NOT is_fraud) / nullif(count_if(NOT is_fraud), 0) AS false_positive_rate,
       any_value(score_shift) AS score_shift
FROM scored JOIN shifts USING (month) GROUP BY month
