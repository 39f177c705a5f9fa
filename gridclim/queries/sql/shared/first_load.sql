-- The store after a first load with the given daily history.
SELECT 'daily_history' AS table_name, date, latitude, longitude,
    NULL::INTEGER AS year, NULL::INTEGER AS week, <<@>>
FROM $rows
UNION ALL
SELECT 'daily_forecast', date, latitude, longitude, NULL, NULL, <<@>>
FROM ${forecast_by_run_day} WHERE run_date = DATE '2021-01-06'
UNION ALL
SELECT 'weekly_history', label, latitude, longitude, year, week, <<@>> FROM ${rolled_up:$rows}
