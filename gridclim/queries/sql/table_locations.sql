SELECT table_name, latitude, longitude, count(*) AS n_rows FROM ${four_tables} GROUP BY ALL
