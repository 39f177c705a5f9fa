SELECT table_name, coalesce(date::VARCHAR, printf('%04d-%02d', year, week)) AS period,
    count(*) AS n_rows
FROM ${four_tables}
GROUP BY ALL
