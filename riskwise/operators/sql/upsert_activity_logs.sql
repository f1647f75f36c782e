-- uses: latest_activity
SELECT * FROM latest_activity
