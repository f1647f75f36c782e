-- uses: activity_day_states
SELECT a.* FROM activity_logs a JOIN activity_day_states s ON CAST(a.created_at AS DATE) = s.sync_date
WHERE NOT s.is_finished AND a.id > s.last_max_id
