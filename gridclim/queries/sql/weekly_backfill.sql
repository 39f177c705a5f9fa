SELECT * EXCLUDE (label)
FROM ${rolled_up:daily_history} ANTI JOIN weekly_history USING (year, week, latitude, longitude)
