SELECT 'history' AS tier, * FROM ${nearest:daily_history}
UNION ALL
SELECT 'forecast', * FROM ${nearest:daily_forecast}
