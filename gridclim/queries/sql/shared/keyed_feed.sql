-- Each reading that has a date and a location, once.
SELECT DISTINCT * FROM ${clean:daily_feed}
WHERE date IS NOT NULL
  AND isfinite(latitude::VARCHAR::DOUBLE) AND isfinite(longitude::VARCHAR::DOUBLE)
