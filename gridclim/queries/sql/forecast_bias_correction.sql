WITH pairs AS (
    SELECT * FROM ${forecast_cases} WHERE metric = 'temperature_2m_mean' AND lead_days >= 0
), lines AS (
    SELECT latitude, longitude, count(*) AS n_pairs, regr_slope(observed, forecast) AS slope,
        regr_intercept(observed, forecast) AS intercept
    FROM pairs GROUP BY ALL HAVING count(DISTINCT forecast) > 1
)
SELECT lines.*, sqrt(avg(error ** 2)) AS rmse_before,
    sqrt(avg((intercept + slope * forecast - observed) ** 2)) AS rmse_after
FROM lines JOIN pairs USING (latitude, longitude)
GROUP BY ALL
