-- uses: latest_activity
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
n AS (SELECT DISTINCT event_name FROM activity_logs),
c AS (SELECT CAST(created_at AS DATE) AS day, event_name, count(*) AS events FROM latest_activity
      WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01' GROUP BY 1, 2)
SELECT d.day, n.event_name, coalesce(c.events, 0) AS events
FROM d CROSS JOIN n LEFT JOIN c ON c.day = d.day AND c.event_name IS NOT DISTINCT FROM n.event_name
