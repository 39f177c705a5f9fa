SELECT 'weekly_history' AS table_name, year, week, latitude, longitude, NULL::VARCHAR AS source,
    false AS moved, <<@>>
FROM ${clean:weekly_history}
UNION ALL
SELECT if(due, 'weekly_history', 'weekly_forecast'), year, week, latitude, longitude,
    if(due, NULL, source), due, <<@>>
FROM (SELECT *, year = 2020 AND week = 53 AS due FROM ${clean:weekly_forecast})
