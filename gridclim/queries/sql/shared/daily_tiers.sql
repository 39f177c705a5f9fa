SELECT 'history' AS tier, * FROM ${clean:daily_history} WHERE date <= DATE '2021-01-03'
UNION ALL
SELECT 'forecast', * FROM ${clean:daily_forecast} WHERE date > DATE '2021-01-03'
