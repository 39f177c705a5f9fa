WITH points AS ${four_tables}, links AS (
    SELECT 'daily_forecast' AS table_name, * FROM ${nearest:daily_forecast}
    UNION ALL
    SELECT 'weekly_history', * FROM ${nearest:weekly_history}
    UNION ALL
    SELECT 'weekly_forecast', * FROM ${nearest:weekly_forecast}
)
SELECT links.* EXCLUDE (squared),
    back.match_latitude = links.latitude AND back.match_longitude = links.longitude AS mutual
FROM links
SEMI JOIN daily_history USING (latitude, longitude)
JOIN ${nearest:daily_history} AS back
    ON back.latitude = links.match_latitude AND back.longitude = links.match_longitude
