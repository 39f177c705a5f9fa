SELECT *, seq_no // 319 AS day_no, (seq_no % 319 // 159)::INTEGER AS hour_no,
    (seq_no % 319 % 159 // 19)::INTEGER AS minute_no
FROM (
    SELECT *, row_number() OVER (ORDER BY latitude, longitude, start_date, end_date) - 1 AS seq_no
    FROM (SELECT DISTINCT latitude, longitude, start_date, end_date FROM ${archive_requests})
)
