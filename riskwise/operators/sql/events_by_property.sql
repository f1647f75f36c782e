-- uses: latest_activity
SELECT coalesce(CASE WHEN json_valid(properties) THEN json_extract_string(properties, '$.source') END, '') AS value,
  count(*) AS events
FROM latest_activity WHERE created_at >= TIMESTAMP '2024-12-31 00:00:00' GROUP BY 1
