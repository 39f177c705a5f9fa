-- Each point of "points" with the nearest location of the given rows, by trying them all.
SELECT *, sqrt(squared) AS distance
FROM (
    SELECT point.*, stored.latitude AS match_latitude, stored.longitude AS match_longitude,
        (point.latitude - stored.latitude) * (point.latitude - stored.latitude)
            + (point.longitude - stored.longitude) * (point.longitude - stored.longitude) AS squared
    FROM ${locations:points} AS point, ${locations:$rows} AS stored
    WHERE isfinite(point.latitude::VARCHAR::DOUBLE) AND isfinite(point.longitude::VARCHAR::DOUBLE)
)
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude ORDER BY squared, match_latitude, match_longitude) = 1
