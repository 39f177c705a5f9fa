SELECT latitude, longitude, min(date) AS start_date, max(date) AS end_date,
    count(*)::INTEGER AS n_days
FROM ${missing_runs}
GROUP BY latitude, longitude, run, year(date)
