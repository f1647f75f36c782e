SELECT transaction_id, user_id, device_id, amount, currency, transaction_type, payment_method,
       status, is_successful, ip_address, country_code, city, created_at, processed_at, _loaded_at
FROM fraud_transactions WHERE transaction_id IS NOT NULL
