WITH last_week AS (
    SELECT * FROM daily_history WHERE date BETWEEN DATE '2020-12-28' AND DATE '2021-01-03'
)
SELECT year, week, latitude, longitude, false AS added, <<@>> FROM ${clean:weekly_history}
UNION ALL
SELECT year, week, latitude, longitude, true, <<@>>
FROM ${iso_weeks:last_week} ANTI JOIN weekly_history USING (year, week, latitude, longitude)
