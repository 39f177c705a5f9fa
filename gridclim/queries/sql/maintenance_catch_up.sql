WITH added AS (
    SELECT date, latitude, longitude, <<@>>
    FROM ${first_fetched} ANTI JOIN daily_history USING (date, latitude, longitude)
    WHERE date BETWEEN DATE '2021-01-04' AND DATE '2021-01-11'
), two_weeks AS (
    SELECT * FROM (FROM added UNION ALL BY NAME FROM daily_history)
    WHERE date BETWEEN DATE '2020-12-28' AND DATE '2021-01-10'
), runs AS (
    SELECT * FROM ${forecast_by_run_day}
    WHERE run_date BETWEEN DATE '2021-01-06' AND DATE '2021-01-13'
)
SELECT 'daily_history' AS table_name, date, latitude, longitude,
    NULL::INTEGER AS year, NULL::INTEGER AS week, <<@>>
FROM added
UNION ALL
SELECT 'daily_forecast', date, latitude, longitude, NULL, NULL, <<@>>
FROM runs WHERE run_date = (SELECT max(run_date) FROM runs)
UNION ALL
SELECT 'weekly_history', label, latitude, longitude, year, week, <<@>>
FROM ${iso_weeks:two_weeks} ANTI JOIN weekly_history USING (year, week, latitude, longitude)
