WITH disagreeing AS (
    SELECT year, week, latitude, longitude, count(*) AS n_disagreeing
    FROM ${iso_weeks:daily_history} AS rolled
    JOIN ${clean:weekly_history} AS stored USING (year, week, latitude, longitude)
    WHERE n_days = 7 AND NOT list_bool_and([<<
        stored.@ IS NOT DISTINCT FROM rolled.@ OR (abs(stored.@ - rolled.@) <= 0.01) IS TRUE
    >>])
    GROUP BY ALL
)
SELECT year, week, latitude, longitude, n_disagreeing, <<@>>
FROM ${iso_weeks:daily_history} JOIN disagreeing USING (year, week, latitude, longitude)
