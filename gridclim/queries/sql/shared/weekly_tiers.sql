SELECT 'history' AS tier, * FROM ${with_monday:weekly_history} WHERE year <= 2020
UNION ALL BY NAME
SELECT 'forecast' AS tier, * FROM ${with_monday:weekly_forecast} WHERE year > 2020
