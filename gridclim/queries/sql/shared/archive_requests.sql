SELECT config_id, latitude, longitude, year::INTEGER AS year,
    greatest(history_start, make_date(year, 1, 1)) AS start_date,
    least(history_end, make_date(year, 12, 31)) AS end_date,
    (end_date - start_date + 1)::INTEGER AS n_days
FROM ${config_points}, generate_series(year(history_start), year(history_end)) AS years(year)
