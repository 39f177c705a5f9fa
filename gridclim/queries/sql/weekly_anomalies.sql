WITH seen AS (
    SELECT isoyear(date)::INTEGER AS year, week(date)::INTEGER AS week, latitude, longitude,
        avg(temperature_2m_mean) AS observed
    FROM ${clean:daily_history} GROUP BY ALL HAVING count(temperature_2m_mean) = 7
)
SELECT seen.*, count(value) AS n_baseline, avg(value) AS normal, observed - normal AS anomaly,
    CASE WHEN count(DISTINCT value) > 1 THEN anomaly / stddev_samp(value) END AS z_score
FROM seen
LEFT JOIN (SELECT * FROM ${values:weekly_history} WHERE metric = 'temperature_2m_mean') AS past
    ON past.latitude = seen.latitude AND past.longitude = seen.longitude
    AND past.week = seen.week AND past.year < seen.year
GROUP BY seen.year, seen.week, seen.latitude, seen.longitude, observed
