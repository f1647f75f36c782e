SELECT device_id, user_id, device_type, os_name, os_version, browser_name, browser_version,
       device_fingerprint, is_emulator, is_rooted, timezone, language, first_seen_at, last_seen_at
FROM devices WHERE device_id IS NOT NULL
