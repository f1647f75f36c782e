SELECT chargeback_id, chargeback_date, amount, reason_category, reason_description, country, payment_method, status
FROM chargebacks ORDER BY chargeback_date DESC, chargeback_id LIMIT 20
