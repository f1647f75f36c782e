-- uses: signup_features
WITH wide AS (
    SELECT strftime(s.signup_timestamp, '%Y-%m') AS month, f.* EXCLUDE (user_id, is_fraud)
    FROM signup_features f JOIN signups s USING (user_id)
), long AS (
    UNPIVOT (SELECT month, COLUMNS(* EXCLUDE (month))::DOUBLE FROM wide) ON COLUMNS(* EXCLUDE (month)) INTO NAME feature VALUE v
), points AS (
    SELECT DISTINCT feature, round(v, 6) AS x FROM long
), shares AS (
    SELECT l.feature, x, month, avg(CASE WHEN round(v, 6) <= x THEN 1.0 ELSE 0.0 END) AS share
    FROM points p JOIN long l ON l.feature = p.feature GROUP BY ALL
), first_month AS (
    SELECT feature, x, share AS first_share FROM shares WHERE month = (SELECT min(month) FROM long)
), drifts AS (
    SELECT month, feature, max(abs(share - first_share)) AS drift FROM shares JOIN first_month USING (feature, x) GROUP BY ALL
)
SELECT month, feature, count(*) AS signups, avg(v) AS mean_value, any_value(drift) AS drift
FROM long JOIN drifts USING (month, feature) GROUP BY month, feature
