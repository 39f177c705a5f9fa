-- Each location's last complete weekly row.
SELECT * FROM ${with_monday:weekly_history}
WHERE list_count([<<@>>]) = 12
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY week_start DESC, idx DESC) = 1
