WITH outlook AS ${rolled_up:daily_forecast}
SELECT year, week, latitude, longitude, 'Provider' AS source, true AS added, <<@>> FROM outlook
UNION ALL
SELECT year, week, latitude, longitude, source, false, <<@>>
FROM ${clean:weekly_forecast} ANTI JOIN outlook USING (year, week, latitude, longitude)
