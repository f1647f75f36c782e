WITH pairs AS (
    SELECT *, row_number() OVER w AS place, lag(name) OVER w AS old_name, lag(email) OVER w AS old_email, lag(role) OVER w AS old_role
    FROM user_versions
    WINDOW w AS (PARTITION BY user_id ORDER BY updated_at, version_id)
), fields AS (
    SELECT version_id, user_id, updated_at, changed_by, place, 'name' AS field_changed, old_name AS old_value, name AS new_value FROM pairs
    UNION ALL SELECT version_id, user_id, updated_at, changed_by, place, 'email', old_email, email FROM pairs
    UNION ALL SELECT version_id, user_id, updated_at, changed_by, place, 'role', old_role, role FROM pairs
)
SELECT version_id, user_id, updated_at AS changed_at, changed_by, field_changed, old_value, new_value
FROM fields
WHERE place > 1 AND old_value IS DISTINCT FROM new_value
