SELECT latitude, longitude, n_rows, coalesce(n_kept, 0) AS n_obs,
    least(156, greatest(1, floor((n_obs - 20) / 156)))::INTEGER AS max_lag,
    n_obs >= 26 AS long_enough, week_start AS base_week
FROM (SELECT latitude, longitude, count(*) AS n_rows FROM weekly_history GROUP BY ALL)
LEFT JOIN (SELECT latitude, longitude, count(*) AS n_kept FROM ${differences} GROUP BY ALL)
    USING (latitude, longitude)
LEFT JOIN ${bases} USING (latitude, longitude)
