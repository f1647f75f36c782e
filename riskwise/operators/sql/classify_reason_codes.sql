WITH codes(code, network, category, description) AS (VALUES
  ('10.4', 'Visa', 'fraud', 'Card Absent Environment'),
  ('10.5', 'Visa', 'fraud', 'Fraud - Card Present'),
  ('13.1', 'Visa', 'service', 'Merchandise/Services Not Received'),
  ('13.3', 'Visa', 'service', 'Not as Described'),
  ('11.1', 'Visa', 'authorization', 'Card Recovery Bulletin'),
  ('11.2', 'Visa', 'authorization', 'Declined Authorization'),
  ('12.1', 'Visa', 'processing', 'Late Presentment'),
  ('12.5', 'Visa', 'processing', 'Incorrect Amount'),
  ('4837', 'Mastercard', 'fraud', 'No Cardholder Authorization'),
  ('4863', 'Mastercard', 'fraud', 'Cardholder Does Not Recognize'),
  ('4853', 'Mastercard', 'service', 'Cardholder Dispute'),
  ('4834', 'Mastercard', 'processing', 'Duplicate Processing'))
SELECT chargeback_id, trim(reason_code) AS reason_code, network, category, description
FROM chargebacks LEFT JOIN codes ON trim(reason_code) = code
