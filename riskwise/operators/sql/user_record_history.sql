WITH pairs AS (
    SELECT *, row_number() OVER w AS place, lag(name) OVER w AS old_name, lag(email) OVER w AS old_email, lag(role) OVER w AS old_role
    FROM user_versions
    WINDOW w AS (PARTITION BY user_id ORDER BY updated_at, version_id)
)
SELECT version_id, user_id, name, email, role, changed_by, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(version_id) OVER w IS NULL AS is_current
FROM pairs
WHERE place = 1 OR name IS DISTINCT FROM old_name OR email IS DISTINCT FROM old_email OR role IS DISTINCT FROM old_role
WINDOW w AS (PARTITION BY user_id ORDER BY updated_at, version_id)
