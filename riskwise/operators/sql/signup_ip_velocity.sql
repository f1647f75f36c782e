WITH counts AS (
    SELECT a.user_id, a.signup_timestamp, a.ip_address, count(b.user_id)::INTEGER AS n
    FROM signups a LEFT JOIN signups b
      ON a.ip_address = b.ip_address AND a.ip_address <> '' AND a.user_id <> b.user_id
     AND b.signup_timestamp BETWEEN a.signup_timestamp - INTERVAL 24 HOURS AND a.signup_timestamp
    GROUP BY ALL
)
SELECT user_id, signup_timestamp, ip_address, n AS ip_signup_count_24h, (n > 3)::INTEGER AS high_ip_velocity FROM counts
