WITH renewed AS (SELECT * FROM ${forecast_by_run_day} WHERE run_date = DATE '2021-01-06')
SELECT 'daily_history' AS table_name, date, latitude, longitude, <<@>> FROM ${clean:daily_history}
UNION ALL
SELECT 'daily_history', date, latitude, longitude, <<@>>
FROM ${first_fetched} ANTI JOIN daily_history USING (date, latitude, longitude)
WHERE date = DATE '2021-01-04'
UNION ALL
SELECT 'daily_forecast', date, latitude, longitude, <<@>> FROM renewed
UNION ALL
SELECT 'daily_forecast', date, latitude, longitude, <<@>> FROM ${clean:daily_forecast}
WHERE NOT EXISTS (FROM renewed)
