-- uses: activity_day_states
SELECT sync_date, CASE WHEN has_row THEN 'unfinished' ELSE 'missing' END AS reason,
  sync_date = min(sync_date) OVER () AS is_resume_point
FROM activity_day_states WHERE NOT is_finished
