-- The weekly aggregates per label and location.
SELECT label, latitude, longitude, count(*)::INTEGER AS n_days,
    avg(temperature_2m_mean) AS temperature_2m_mean,
    max(temperature_2m_max) AS temperature_2m_max,
    min(temperature_2m_min) AS temperature_2m_min,
    avg(cloud_cover_mean) AS cloud_cover_mean,
    max(cloud_cover_max) AS cloud_cover_max,
    min(cloud_cover_min) AS cloud_cover_min,
    avg(wind_speed_10m_mean) AS wind_speed_10m_mean,
    min(wind_speed_10m_min) AS wind_speed_10m_min,
    max(wind_speed_10m_max) AS wind_speed_10m_max,
    avg(sunshine_duration) AS sunshine_duration,
    coalesce(sum(precipitation_sum), 0) AS precipitation_sum,
    coalesce(sum(precipitation_hours), 0) AS precipitation_hours
FROM ${clean:$rows}
GROUP BY label, latitude, longitude
