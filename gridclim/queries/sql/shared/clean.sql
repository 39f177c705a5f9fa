-- The rows with NaN metrics as null.
SELECT * REPLACE (<<nullif(@::VARCHAR::DOUBLE, 'NaN') AS @>>) FROM $rows
