-- uses: latest_activity
SELECT CAST(created_at AS DATE) AS day, event_name, count(*) AS events FROM latest_activity
WHERE created_at >= TIMESTAMP '2024-12-02 00:00:00' AND created_at < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1, 2
