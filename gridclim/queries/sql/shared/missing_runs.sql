-- The missing cells, where the days of an unbroken run share their "run".
SELECT *, date - row_number() OVER (PARTITION BY latitude, longitude ORDER BY date)::INTEGER AS run
FROM ${missing_cells}
