SELECT 'daily_history' AS table_name, * FROM daily_history
UNION ALL BY NAME SELECT 'daily_forecast' AS table_name, * FROM daily_forecast
UNION ALL BY NAME SELECT 'weekly_history' AS table_name, * FROM weekly_history
UNION ALL BY NAME SELECT 'weekly_forecast' AS table_name, * FROM weekly_forecast
