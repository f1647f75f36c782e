SELECT fraud_event_id, transaction_id, user_id, fraud_type, fraud_source, confidence_score,
       is_confirmed, reviewed_by, detected_at, confirmed_at, notes
FROM fraud_labels
