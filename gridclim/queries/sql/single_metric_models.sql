WITH steps AS ${differences}, pairs AS (
    SELECT *, lag(value) OVER (PARTITION BY latitude, longitude, metric ORDER BY obs_no) AS earlier
    FROM ${values:steps}
)
SELECT latitude, longitude, metric, count(earlier) AS n_pairs,
    if(count(DISTINCT earlier) > 1, regr_slope(value, earlier), NULL) AS slope,
    if(count(DISTINCT earlier) > 1, regr_intercept(value, earlier), NULL) AS intercept
FROM (FROM ${locations:weekly_history}, ${metric_names})
LEFT JOIN pairs USING (latitude, longitude, metric)
GROUP BY ALL
