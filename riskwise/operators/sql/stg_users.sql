SELECT user_id, email, phone_hash, account_status, is_verified, verification_level, signup_source,
       signup_country, signup_device_type, created_at AS registered_at, last_login_at,
       TIMESTAMP '2025-01-01 00:00:00' AS _refreshed_at
FROM fraud_users WHERE user_id IS NOT NULL
