WITH stored AS ${four_tables}
SELECT table_name, idx, latitude, longitude, date, year, week, source, <<@>>
FROM ${clean:stored}
SEMI JOIN lookup_requests USING (latitude, longitude)
