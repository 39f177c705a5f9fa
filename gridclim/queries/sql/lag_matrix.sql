WITH vectors AS (
    SELECT latitude, longitude, obs_no,
        least(156, greatest(1, floor((n_obs - 20) / 156)))::INTEGER AS max_lag, [<<@>>] AS target
    FROM ${differences}
)
SELECT later.*, flatten(list(earlier.target ORDER BY earlier.obs_no DESC)) AS lags
FROM vectors AS later
JOIN vectors AS earlier ON earlier.latitude = later.latitude AND earlier.longitude = later.longitude
    AND later.obs_no - earlier.obs_no BETWEEN 1 AND later.max_lag
WHERE later.obs_no > later.max_lag
GROUP BY ALL
