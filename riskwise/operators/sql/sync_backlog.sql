-- uses: incremental_extract
SELECT CAST(created_at AS DATE) AS sync_date, count(*) AS rows_pending, min(id) AS min_id, max(id) AS max_id
FROM incremental_extract GROUP BY 1
