SELECT config_id, count(DISTINCT (latitude, longitude)) AS n_points,
    count(DISTINCT year)::INTEGER AS n_years, count(*) AS archive_requests,
    archive_requests * 31.3::DOUBLE AS archive_cost, n_points * 1.2::DOUBLE AS forecast_cost,
    archive_cost + forecast_cost AS total_cost
FROM ${archive_requests}
GROUP BY config_id
