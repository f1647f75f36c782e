WITH held AS (
    SELECT account_id, 'accounts' AS system, name, email, phone, address FROM accounts
    UNION ALL SELECT account_id, system, name, email, phone, address FROM personal_records
), fields AS (
    SELECT account_id, system, 'name' AS field, name AS v, name = 'DELETED USER' OR starts_with(name, 'ANON_') AS masked FROM held
    UNION ALL SELECT account_id, system, 'email', email, email LIKE '%@anonymized.local' FROM held
    UNION ALL SELECT account_id, system, 'phone', phone, phone = '000-000-0000' FROM held
    UNION ALL SELECT account_id, system, 'address', address, address = 'REDACTED' FROM held
)
SELECT account_id, system, field, count(*) AS exposed_rows, anonymized_at
FROM fields JOIN (SELECT account_id, anonymized_at FROM accounts WHERE anonymized_at IS NOT NULL) USING (account_id)
WHERE v <> '' AND NOT masked
GROUP BY account_id, system, field, anonymized_at
