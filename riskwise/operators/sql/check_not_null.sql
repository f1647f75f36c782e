SELECT * FROM fraud_users WHERE email IS NULL
