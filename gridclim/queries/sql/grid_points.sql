SELECT config_id,
    row_number() OVER (PARTITION BY config_id ORDER BY latitude, longitude) - 1 AS point_no,
    latitude, longitude
FROM ${config_points}
